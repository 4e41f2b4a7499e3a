"""Column expressions for keywords and link domains."""

from __future__ import annotations

from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.config import MIN_KEYWORD_LENGTH

# The 77 default stopwords: common English words and the feed's own words
# (new, hn, show, ask), in their customary order.
DEFAULT_STOPWORDS = (
    "the", "a", "an", "and", "or", "but", "if", "then", "so",
    "of", "to", "in", "on", "at", "by", "for", "with", "about",
    "as", "is", "are", "was", "were", "be", "been", "being",
    "this", "that", "these", "those", "it", "its", "i", "you",
    "he", "she", "we", "they", "them", "his", "her", "our", "your",
    "not", "no", "do", "does", "did", "has", "have", "had",
    "will", "would", "can", "could", "should", "what", "when",
    "where", "who", "why", "how", "all", "any", "from", "into",
    "up", "down", "out", "over", "under", "again", "new", "now",
    "hn", "show", "ask",
)

# Words are separated by runs of these six characters only: space, tab, line
# feed, vertical tab, form feed, carriage return.  Other white space (such as
# a no-break space) is punctuation and is deleted inside a word.
WORD_SEPARATORS = r"[ \t\n\x0B\f\r]+"

# After lower-casing, every character that is neither a-z, 0-9 nor a
# separator is deleted, so "real-time" becomes "realtime" and "C++" becomes
# "c".  Deleting before splitting is the same as deleting inside each word.
# The kept characters are listed one by one because Java looks such a class up in
# a table; with ranges it tests each range for every character, ten times slower.
_NOT_KEPT = rf"[^{ascii_lowercase}{digits} \t\n\x0B\f\r]+"

# Link host rule: optional http or https scheme, then everything up to the
# first slash or colon; one leading "www." is removed afterwards.
HOST_PATTERN = r"^(?:https?://)?([^/:]+)"
WWW_PREFIX = r"^www\."


def cleaned_words(text: Column) -> Column:
    """Array of cleaned words of ``text``: lower-cased, only a-z and 0-9 kept.

    Empty and short words are still in the array; see :func:`keyword_filter`.
    """
    return F.split(F.regexp_replace(F.lower(text), _NOT_KEPT, ""), WORD_SEPARATORS)


def keyword_filter(word: Column, min_length: int = MIN_KEYWORD_LENGTH) -> Column:
    """True for a cleaned word long enough to be a keyword.

    Cleaned words are ASCII: their bytes are their characters, and needn't be counted.
    """
    return F.octet_length(word) >= min_length


def extract_domain(url: Column) -> Column:
    """The link domain of ``url`` by the feed's host rule.

    Case and white space are kept, so ``HTTPS://x`` gives ``HTTPS`` and
    ``user:pw@host`` gives ``user``; a query string with no slash before it
    stays attached.  Null for a null url, no match, or an empty host.
    """
    host = F.regexp_extract(url, HOST_PATTERN, 1)
    return F.when(url.isNotNull() & (host != ""), F.regexp_replace(host, WWW_PREFIX, ""))
