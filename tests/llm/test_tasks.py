"""Tests for returning a Python worker's freed batch memory to the operating system."""

import platform
import re
from pathlib import Path

import numpy as np
import pytest

from riskloom.llm.tasks import release_freed_memory


def get_anonymous_rss_mb():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        >> 10
    )


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="measures the GNU allocator"
)
def test_releases_freed_memory_from_fragmented_heap():
    live_arrays = [np.ones(1 << 13) for _ in range(2048)][::64]
    rss_before_mb = get_anonymous_rss_mb()
    release_freed_memory()
    assert get_anonymous_rss_mb() < rss_before_mb - 64
    assert all(array.all() for array in live_arrays)
