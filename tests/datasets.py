"""Where the tests find the feed's tables."""

import os


def data_dir(scale: str) -> str:
    """Folder of the feed tables at one scale (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
