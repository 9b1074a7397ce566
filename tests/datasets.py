"""Where the tests find stored tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os

TABLES = ("page_creations", "page_history", "topic_records", "feed_frames", "api_requests")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
