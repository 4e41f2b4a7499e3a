"""Constants of the feed and of its analyses, with their defaults."""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc

# The analysis instant used when a job is not given one.
DEFAULT_AS_OF = dt.datetime(2026, 11, 30, 0, 0, 0, tzinfo=UTC)

# Listings polled each cycle, in the order they are read; the order also
# decides which listing a story is attributed to when it appears in several.
LISTINGS = ("top", "new", "ask", "show")

# How many ids are taken from the head of each listing per poll.
STORIES_PER_LISTING = 3

# Size of each top-N ranking.
TOP_N = 5

# Analysis windows.
RECENT_HOURS = 24
BASELINE_DAYS = 7

# Band around the weekly rate inside which a domain is "flat": a domain is
# rising when its 24 h rate exceeds the weekly rate by more than 10 %, falling
# when it is more than 10 % below it.  As integers over recent r and older b
# stories: rising when 70 r > 11 b, falling when 70 r < 9 b.
RISING_NUM, FALLING_NUM, BAND_DEN = 11, 9, 70

# Floor on a story's age, in hours, when dividing gains by age.
MIN_AGE_HOURS = 0.01

# Minimum length of a cleaned keyword.
MIN_KEYWORD_LENGTH = 3

# Names of the stored tables.
TABLES = ("api_responses", "bronze_items", "story_snapshots", "comments", "extra_stopwords")
