"""Extract validated PII, other candidate identifiers, and the context words around both.

All searches run in time linear in the text length, regardless of content.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pyarrow as pa
import xxhash

from lendloom.llm.kernels.words import split_batches

SEED_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")

# Every IP address, card and phone number lies within a numeric run, so only those are searched.
_NUMERIC_RUN_PATTERN = re.compile(r"[+0-9][ ().0-9+-]{6,}")
# The second alternative consumes digits that do not start an IP address.
_IP_PATTERN = re.compile(r"[0-9]++(?:\.[0-9]++){3}|[0-9]++")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Identifiers are matched from their first digit or @, then extended left over the start characters.
_IDENTIFIER_END_PATTERN = re.compile(
    r"[0-9@](?:[\w@]|[./+-]\w|(?<=[0-9])(?:\) ?| \(?)[0-9])*+"
)
_IDENTIFIER_START_CHARS = string.ascii_letters + "_.+-"
_MIN_IDENTIFIER_LENGTH = 6

# Lowercase letters as defined by ``Words.without_punctuation``, which is used to count contexts.
_WORD_PATTERN = re.compile(r"[a-z\xc0-\u1fff\u2080-\u2fff\u3040-\U0010ffff]+")
_CONTEXT_CHARACTERS = 48

_SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
_MENTION_TYPE = pa.struct(
    [*_SPAN_FIELDS, ("entity", pa.int64()), ("patterns", pa.list_(pa.string()))]
)


def find_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each text's seeds, then its candidates (null kind). Values are emitted as hashes."""
    for batch in split_batches(batches):
        mentions_per_doc = [
            _extract_mentions(text) for text in batch["text"].to_pylist()
        ]
        mentions = pa.array(mentions_per_doc, pa.list_(_MENTION_TYPE))
        yield pa.record_batch({"doc_id": batch["doc_id"], "mentions": mentions})


def find_seeds(text: str) -> list[tuple[str, int, int]]:
    """Return validated spans ordered by kind, then position. Spans of one kind never overlap."""
    seeds = [("email", start, end) for start, end in _find_emails(text)]
    runs = [run.span() for run in _NUMERIC_RUN_PATTERN.finditer(text)]
    checks = (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    for kind, pattern, is_valid in checks:
        matches = (match for run in runs for match in pattern.finditer(text, *run))
        seeds += [(kind, *match.span()) for match in matches if is_valid(match[0])]
    return seeds


def _extract_mentions(text: str) -> list[tuple]:
    spans = find_seeds(text)
    seed_mask = bytearray(len(text) if spans else 0)
    for _, start, end in spans:
        seed_mask[start:end] = b"\1" * (end - start)
    spans += [
        (None, *span) for span in _find_candidates(text) if seed_mask.find(1, *span) < 0
    ]
    return [
        (
            kind,
            start,
            end,
            _entity_hash(text[start:end]),
            _context_patterns(text, start, end),
        )
        for kind, start, end in spans
    ]


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    cursor = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        at_pos, end = domain.span()
        start = cursor + len(text[cursor:at_pos].rstrip(_LOCAL_PART_CHARS))
        cursor = end if start < at_pos else at_pos + 1
        if start < at_pos:
            yield start, end


def _find_candidates(text: str) -> Iterator[tuple[int, int]]:
    cursor = 0
    for match in _IDENTIFIER_END_PATTERN.finditer(text):
        preceding = text[cursor : match.start()]
        prefix = preceding[len(preceding.rstrip(_IDENTIFIER_START_CHARS)) :].lstrip(
            "_.-"
        )
        start = match.start() - len(prefix)
        cursor = match.end()
        if cursor - start >= _MIN_IDENTIFIER_LENGTH:
            yield start, cursor


def _context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a span's context patterns, such as ``me at _``, ``at _`` and ``at _ today``."""
    left = _WORD_PATTERN.findall(
        text[max(start - _CONTEXT_CHARACTERS, 0) : start].lower()
    )[-2:]
    right = _WORD_PATTERN.findall(text[end : end + _CONTEXT_CHARACTERS].lower())[:1]
    contexts = ([*left, "_"], [*left[-1:], "_"], [*left[-1:], "_", *right])
    return sorted({" ".join(words) for words in contexts if len(words) > 1})


def _entity_hash(value: str) -> int:
    return xxhash.xxh3_64_intdigest(value.lower().encode()) >> 1


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


def _is_card(value: str) -> bool:
    """Return whether the value has 16 to 19 digits and passes the Luhn check."""
    digits = [int(character) for character in reversed(value) if character.isdigit()]
    doubled = (2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(value: str) -> bool:
    return 8 <= sum(map(str.isdigit, value)) <= 15
