"""URL filtering with glob rules, evaluated together by a bit-parallel automaton.

Each glob position is one bit in a shared state vector. For each input byte, the vector is shifted
and masked with the positions that accept that byte (Shift-And); a star wildcard is a state with a
self-loop. See Navarro and Raffinot, "Flexible Pattern Matching in Strings" (2002).
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.expressions import unique_column_name, url_host, url_path
from shelfcast.llm.runtime import annotate_texts
from shelfcast.llm.words import offsets
from shelfcast.operators.joins import union_batches
from shelfcast.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"
# Transition masks use 64 bytes per state, so this caps the broadcast automaton at 64 MB.
MAX_STATES = 1 << 20

_STATE_WORDS_AT_ONCE = 1 << 16
_GLOB_ELEMENT = re.compile(rb"\*\*|\\.|.", re.DOTALL)
_ESCAPE = re.compile(rb"%([0-9A-Fa-f]{2})")
_PORT = re.compile(rb":\d*\Z")
# Unreserved characters are equivalent to their percent-encoded form (RFC 3986).
_UNRESERVED = re.compile(rb"[A-Za-z0-9._~-]")
_ANY_BYTE = np.arange(256)
_CONTINUATION_BYTES = np.arange(0x80, 0xC0)
_ALL_BUT_SLASH = np.setdiff1d(_ANY_BYTE, [ord("/")])
_FIRST_BYTES = np.setdiff1d(_ALL_BUT_SLASH, _CONTINUATION_BYTES)


@dataclass(frozen=True)
class UrlRule:
    r"""An allow or block rule for URLs whose concatenated host and path match any of the globs.

    ``?`` matches one character and ``*`` matches zero or more, but neither matches a slash. ``**``
    matches anything, and ``\`` escapes the next character.
    """

    name: str
    verdict: str
    globs: Sequence[str]
    priority: int = 0

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK) or isinstance(self.globs, str):
            raise ValueError(
                f"{self.name} needs a list of globs, and {ALLOW} or {BLOCK}"
            )

    @classmethod
    def for_site(cls, verdict: str, host: str, path: str = "/") -> UrlRule:
        """Create a path-prefix rule for a host and its subdomains. Longer rules take priority."""
        name = host + path
        escaped = re.sub(r"[*?\\]", r"\\\g<0>", name)
        suffixes = ["**"] if path else ["", "/**"]
        globs = [
            prefix + escaped + suffix for prefix in ("", "*.") for suffix in suffixes
        ]
        return cls(name, verdict, globs, len(name))


class GlobAutomaton:
    """A glob NFA packed into 64-bit words. Each glob has a start state plus one per character."""

    def __init__(self, globs: Sequence[str]) -> None:
        patterns = [_GLOB_ELEMENT.findall(glob.encode()) for glob in globs]
        states = sum(
            1 + sum(token not in (b"*", b"**") for token in tokens)
            for tokens in patterns
        )
        if states > MAX_STATES:
            raise ValueError(
                f"the globs need {states} states; at most {MAX_STATES} fit at once"
            )
        num_words = states // 64 + 1
        self._enters, self._stays = np.zeros((2, 256, num_words), np.uint64)
        self._initial, self._accepting = np.zeros((2, num_words), np.uint64)
        last_states, state = [], 0
        for tokens in patterns:
            self._initial[state // 64] |= _state_bit(state)
            for token in tokens:
                state = self._add(token, state)
            self._accepting[state // 64] |= _state_bit(state)
            last_states.append(state)
            state += 1
        self._last_states = np.array(last_states)

    def _add(self, token: bytes, state: int) -> int:
        if token in (b"*", b"**"):
            self._stays[
                _ALL_BUT_SLASH if token == b"*" else _ANY_BYTE, state // 64
            ] |= _state_bit(state)
            return state
        state += 1
        self._enters[
            _FIRST_BYTES if token == b"?" else token[-1], state // 64
        ] |= _state_bit(state)
        if token == b"?":
            self._stays[_CONTINUATION_BYTES, state // 64] |= _state_bit(state)
        return state

    def first_matches(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the index of the first glob that fully matches each UTF-8 text, or -1 if none."""
        lengths = np.array([len(text) for text in texts], np.int64)
        data = np.frombuffer(b"".join(texts), np.uint8)
        starts = offsets(lengths)
        longest_first = np.argsort(-lengths)
        matches = np.empty(len(texts), np.int64)
        batch_size = max(1, _STATE_WORDS_AT_ONCE // len(self._initial))
        for batch_start in range(0, len(texts), batch_size):
            batch = longest_first[batch_start : batch_start + batch_size]
            matches[batch] = self._first_accepted(
                self._run(data, starts[batch], lengths[batch])
            )
        return matches

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Scan texts in lockstep and return their final states. Expects the longest text first."""
        states = np.tile(self._initial, (len(starts), 1))
        active_counts = np.searchsorted(-lengths, -np.arange(lengths[0]))
        for position, count in enumerate(active_counts.tolist()):
            current = states[:count]
            input_bytes = data[starts[:count] + position]
            shifted = current << np.uint64(1)
            shifted[:, 1:] |= current[:, :-1] >> np.uint64(63)
            current[:] = (
                shifted & self._enters[input_bytes] | current & self._stays[input_bytes]
            )
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._accepting
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(states)), word_index]
        lowest_state = 64 * word_index + np.bitwise_count(~bits & (bits - np.uint64(1)))
        return np.where(bits != 0, np.searchsorted(self._last_states, lowest_state), -1)


def _state_bit(state: int) -> np.uint64:
    return np.uint64(1 << state % 64)


def normal_address(address: bytes) -> bytes:
    """Normalize a host and path to canonical form.

    Strips user info, port and trailing dots from the host and lowercases it. Decodes
    percent-encoded unreserved characters and uppercases the other escapes. Removes empty path
    segments and resolves dot segments; an empty path becomes ``/``.
    """
    authority, *segments = _ESCAPE.sub(_normalize_escape, address).split(b"/")
    host = _PORT.sub(b"", authority.rpartition(b"@")[2]).rstrip(b".").lower()
    filename = segments.pop() if segments and segments[-1] not in (b".", b"..") else b""
    directories: list[bytes] = []
    for segment in segments:
        if segment == b"..":
            del directories[-1:]
        elif segment not in (b"", b"."):
            directories.append(segment)
    return b"/".join([host, *directories, filename])


def _normalize_escape(escape: re.Match[bytes]) -> bytes:
    character = bytes([int(escape[1], 16)])
    return character if _UNRESERVED.match(character) else escape[0].upper()


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    *,
    default: str = ALLOW,
    normalize: bool = False,
    url_col: str = "url",
    block_states: int = MAX_STATES,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matching ``rule`` and ``verdict``.

    Matching ignores the scheme, query, fragment and host case. The highest-priority matching rule
    applies, with ties broken by input order. If no rule matches, ``rule`` is null and ``verdict``
    is ``default``. No shuffle is needed when the rules fit in a single automaton.

    URLs that are null, empty or missing ``://`` get an empty host and path. Long URLs are not
    truncated, duplicate rows get the same verdict, and empty input produces empty output. Existing
    columns with the output names are overwritten.

    Args:
        normalize: Apply ``normal_address`` before matching so that equivalent URLs cannot bypass
            a rule. The ``host`` and ``path`` output columns are not affected.
        block_states: Maximum number of states per broadcast automaton, up to ``MAX_STATES``.
            Larger rule sets are evaluated in batches, with the same result.
    """
    parsed = pages.withColumns({"host": url_host(url_col), "path": url_path(url_col)})
    first, *rest = _batch_rules(
        sorted(rules, key=lambda rule: -rule.priority), block_states
    )
    result = _apply_rules(parsed, first, normalize)
    if rest:
        temp_col = unique_column_name(result, "later")
        matches = _find_first_matches(parsed.select("host", "path"), rest, normalize)
        fallback = F.col(temp_col)
        join_condition = (F.col("host") == fallback["host"]) & (
            F.col("path") == fallback["path"]
        )
        result = (
            result.join(
                matches.select(F.struct("*").alias(temp_col)), join_condition, "left"
            )
            .withColumns(
                {name: F.coalesce(name, fallback[name]) for name in ("rule", "verdict")}
            )
            .drop(temp_col)
        )
    return result.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _batch_rules(
    rules: Sequence[UrlRule], block_states: int
) -> Iterator[list[UrlRule]]:
    """Batch rules in order to fit one automaton. A glob of n bytes needs at most n + 1 states."""
    batch, batch_states = [], 0
    for rule in rules:
        rule_states = sum(len(glob.encode()) + 1 for glob in rule.globs)
        if batch and batch_states + rule_states > block_states:
            yield batch
            batch, batch_states = [], 0
        batch.append(rule)
        batch_states += rule_states
    yield batch


def _apply_rules(df: DataFrame, rules: Sequence[UrlRule], normalize: bool) -> DataFrame:
    """Add the first matching ``rule`` and its ``verdict``, both null if no rule matches."""
    outcomes = [(rule.name, rule.verdict) for rule in rules for _ in rule.globs]
    automaton = GlobAutomaton([glob for rule in rules for glob in rule.globs])
    broadcast_rules = df.sparkSession.sparkContext.broadcast(
        (automaton, [*outcomes, (None, None)])
    )

    def match_urls(urls: Sequence[bytes]) -> list[tuple]:
        matcher, glob_outcomes = broadcast_rules.value
        addresses = list(map(normal_address, urls)) if normalize else urls
        return [
            glob_outcomes[match] for match in matcher.first_matches(addresses).tolist()
        ]

    address = F.concat("host", "path").cast("binary")
    return annotate_texts(df, address, match_urls, "rule string, verdict string")


def _find_first_matches(
    addresses: DataFrame, batches: Sequence[Sequence[UrlRule]], normalize: bool
) -> DataFrame:
    """Return each address's first match across the rule batches, materializing only matches."""

    def match_batch(i: int) -> DataFrame:
        matches = _apply_rules(addresses, batches[i], normalize).filter(
            F.col("verdict").isNotNull()
        )
        return materialize(
            matches.distinct().withColumn("block", F.lit(i)), "block-matches"
        )

    first = F.min(F.struct("block", "rule", "verdict")).alias("first")
    matches = (
        union_batches(map(match_batch, range(len(batches))))
        .groupBy("host", "path")
        .agg(first)
    )
    return materialize(
        matches.select("host", "path", "first.rule", "first.verdict"), "url-matches"
    )
