"""Text of pages against one regular expression, on markup made up here."""

import random
import re
import time

import pytest

from tablevet.llm.page_language import visible_text

HIDDEN = re.compile(rb"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", re.S | re.I)


def test_same_as_one_expression():
    rng = random.Random(8)
    parts = [b"<script ", b"<SCRIPT>", b"</script >", b"<style", b"</STYLE>", b"<!--", b"-->", b"<", b">", b"&amp;", b"&", b"#", b"a", b" x ", b"<p>", b"\n"]
    for _ in range(20_000):
        html = b"".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        assert visible_text(html) == HIDDEN.sub(b" ", html), html


@pytest.mark.parametrize("part", [b"<script ", b"<!--", b"<", b"&a", b"<style>x"])
def test_time_grows_with_length(part):
    start = time.process_time()
    visible_text(part * (2_000_000 // len(part)))
    assert time.process_time() - start < 10
