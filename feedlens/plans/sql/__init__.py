"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file is an independent statement of one job's result over
the feed's tables, registered as views under their table names.  The tests
run it next to the Spark job and compare the two row sets.  ``{{STOPWORDS}}``
stands for the default stopwords as a ``VALUES`` list and ``{{AS_OF}}`` for
the default analysis instant.
"""

from __future__ import annotations

import os

from feedlens.config import DEFAULT_AS_OF
from feedlens.functions.text import DEFAULT_STOPWORDS

_HERE = os.path.dirname(__file__)


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of job ``name``, placeholders filled in."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    stopwords = ", ".join(f"('{w}')" for w in DEFAULT_STOPWORDS)
    as_of = "TIMESTAMPTZ '" + DEFAULT_AS_OF.strftime("%Y-%m-%d %H:%M:%S") + "+00'"
    return text.replace("{{STOPWORDS}}", stopwords).replace("{{AS_OF}}", as_of)
