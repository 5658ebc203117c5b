"""URL rules as one bit-parallel automaton that follows all patterns at once.

Patterns are packed into words of 64 bits, one bit per state.  Each character of a
URL shifts all states and masks them, for all URLs of a batch together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgrid.llm.batches import as_array, encoded, offsets, text_steps

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class GlobAutomaton:
    """Matches whole strings: ``?`` is one byte, ``*`` any bytes but ``/``, ``**`` any bytes."""

    def __init__(self, patterns: list[str]):
        enter, stay, self.first, self.final = [], [], [], []  # bytes that lead into a state, and that keep it
        any_byte, no_slash = set(range(256)), set(range(256)) - {ord("/")}
        for pattern in patterns:
            self.first.append(len(enter))
            enter.append(set())
            stay.append(set())
            for byte in pattern.encode().replace(b"**", b"\0"):
                if byte in (0, ord("*")):
                    stay[-1] = stay[-1] | (any_byte if byte == 0 else no_slash)
                else:
                    enter.append(any_byte if byte == ord("?") else {byte})
                    stay.append(set())
            self.final.append(len(enter) - 1)
        self.words = max(1, -(-len(enter) // 64))
        self.enter, self.stay = self.masks(enter), self.masks(stay)
        self.begin = np.zeros(self.words, np.uint64)
        for state in self.first:
            self.begin[state // 64] |= np.uint64(1 << state % 64)

    def masks(self, states: list[set[int]]) -> np.ndarray:
        out = np.zeros((256, self.words), np.uint64)
        for i, found in enumerate(states):
            out[sorted(found), i // 64] |= np.uint64(1 << i % 64)
        return out

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """Which pattern (column) fits which text (row)."""
        sizes = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-sizes, kind="stable")  # the texts not yet ended come first
        data, at = np.frombuffer(b"".join(texts), np.uint8), offsets(sizes)[:-1][order]
        active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
        states = np.tile(self.begin, (len(texts), 1))
        one, high = np.uint64(1), np.uint64(63)
        for i, n in enumerate(active.tolist()):
            now, byte = states[:n], data[at[:n] + i]
            shifted = now << one
            shifted[:, 1:] |= now[:, :-1] >> high
            states[:n] = shifted & self.enter[byte] | now & self.stay[byte]
        out = np.empty((len(texts), len(self.final)), bool)
        for p, state in enumerate(self.final):
            out[order, p] = states[:, state // 64] >> np.uint64(state % 64) & one > 0
        return out


def judge_urls(pages: DataFrame, rules: dict[str, str], blocked: list[str], url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    ``rules`` maps ``host/path`` to a verdict.  A rule fits its host and all
    subdomains if the URL's path starts with the rule's; the longest that fits wins
    (of equally long ones, the first in the alphabet).  URLs that no rule fits are
    blocked if a pattern of ``blocked`` fits host and path.  The host is lower-cased;
    a NULL URL or one without ``://`` has neither host nor path, and is allowed.
    """
    names = sorted(rules, key=lambda r: (-len(r), r))
    automaton = GlobAutomaton([x for r in names for x in (f"{r}**", f"*.{r}**")] + list(blocked))

    @F.arrow_udf("struct<rule:string,verdict:string>")
    def judge(urls: pa.Array) -> pa.Array:
        found = []
        for step in text_steps(as_array(urls)):
            fits = automaton.matches(encoded(step))
            by_rule, by_glob = fits[:, : 2 * len(names)], fits[:, 2 * len(names) :].any(axis=1)
            which = np.where(by_rule.any(axis=1), by_rule.argmax(axis=1) // 2, -1) if names else np.full(len(fits), -1)
            for i, glob in zip(which.tolist(), by_glob.tolist()):
                verdict = rules[names[i]] if i >= 0 else "block" if glob else "allow"
                found.append({"rule": names[i] if i >= 0 else None, "verdict": verdict})
        return pa.array(found, pa.struct([("rule", pa.string()), ("verdict", pa.string())]))

    url = F.coalesce(F.col(url_col), F.lit(""))
    rest = F.when(F.locate("://", url) > 0, F.substr(url, F.locate("://", url) + 3)).otherwise("")
    split = pages.drop("host", "path", "rule", "verdict").withColumns({
        "host": F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
        "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
    })
    judged = split.withColumn("_judged", judge(F.concat("host", "path")))
    return judged.select("*", "_judged.rule", "_judged.verdict").drop("_judged")
