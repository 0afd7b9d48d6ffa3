"""Secret scans by patterns and by character Markov models, with built-in functions only.

Patterns find the secrets that announce themselves. For the rest, two first-order Markov models are
counted from labelled strings, one of random strings and one of ordinary identifiers. A long token
is a secret if the first explains it much better than the second.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    array_sort,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    get,
    initcap,
    inline,
    instr,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    repeat,
    sha2,
    sign,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    try_divide,
    unhex,
    upper,
    xxhash64,
)

from lendloom.functions import sql
from lendloom.llm.columns import column, select_id_and_text
from lendloom.llm.spans import bind, matches, drop_overlapping

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 8
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
HEX_KEY_PATTERN = "[0-9a-f]{32,}"

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

# The characters of a token. A state is a position in this string, from 1; 0 is any other or none.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_NUM_STATES = len(ALPHABET) + 1

# The share of each model that is uniform. It limits what one unseen transition can prove.
_SMOOTHING = 0.1


@dataclass(frozen=True)
class SecretScanner:
    """``ratios`` holds the log-likelihood ratio of every transition, random over ordinary.

    A token of ``min_length`` or more characters, one of them a letter, is reported if its mean
    ratio per character reaches ``threshold``.
    """

    ratios: tuple[float, ...]
    min_length: int = 20
    threshold: float = 0.6

    @classmethod
    def fit(
        cls, samples: DataFrame, text_col: str = "sample", label_col: str = "is_random"
    ) -> SecretScanner:
        """Count the transitions of all samples. Those with a null are ignored.

        Without both kinds of sample every ratio is 0, and only the patterns find anything.
        """
        steps = samples.select(
            column(label_col, "boolean").alias("is_random"),
            explode(_transition_indices(column(text_col, "string"))).alias("step"),
        )
        counts = {True: Counter(), False: Counter()}
        # At most two rows for each of the 67 x 67 transitions.
        for is_random, step, n in (
            steps.dropna().groupBy("is_random", "step").count().collect()
        ):
            counts[is_random][step] = n
        if not all(counts.values()):
            return cls((0.0,) * _NUM_STATES**2)
        pairs = zip(
            _transition_probabilities(counts[True]),
            _transition_probabilities(counts[False]),
            strict=True,
        )
        return cls(
            tuple(round(math.log(random / ordinary), 3) for random, ordinary in pairs)
        )

    def randomness(self, token: Column) -> Column:
        """The mean log-likelihood ratio of a string's characters; null for an empty one."""
        return self._with_ratios(
            lambda ratios: _mean_log_likelihood_ratio(token, ratios)
        )

    def find(self, text: Column) -> Column:
        """A text's secrets as ``kind``, ``start``, ``end`` and ``value``, by start, then kind."""
        return self._with_ratios(lambda ratios: self._find(text, ratios))

    def _with_ratios(self, body: Callable[[Column], Column]) -> Column:
        return bind(expr(sql.constant(self.ratios, "array<double>")), body)

    def _find(self, text: Column, ratios: Column) -> Column:
        def is_long_enough(match: Column) -> Column:
            assigned = regexp_extract(match["value"], ASSIGNMENT_PATTERN, 2)
            return length(assigned) >= MIN_ASSIGNED_LENGTH

        def is_random(token: Column) -> Column:
            return token.rlike("[A-Za-z]") & (
                _mean_log_likelihood_ratio(token, ratios) >= self.threshold
            )

        by_pattern = concat(
            F.filter(matches(text, ASSIGNMENT_PATTERN, "assign"), is_long_enough),
            matches(text, ACCESS_KEY_PATTERN, "access"),
            matches(text, HEX_KEY_PATTERN, "hex"),
        )
        long_token = (
            f"(?<!{_TOKEN_CHAR_PATTERN}){_TOKEN_CHAR_PATTERN}{{{self.min_length},}}"
        )
        random = matches(text, long_token, "random", only=is_random)
        found = bind(
            by_pattern, lambda known: concat(known, drop_overlapping(random, known))
        )
        # The sort is stable, so spans that start together stay in the order of their kinds.
        return array_sort(found, lambda a, b: sign(a["start"] - b["start"]).cast("int"))

    def scan(
        self, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Per row, ``doc_id`` and ``secrets``. It is a projection, so it also runs on a stream.

        Positions count characters from 0 and ends are exclusive. Matches of one kind never overlap,
        and a random token is added only where no pattern matched. Texts are read whole; a null or
        empty one has no secrets. Repeated rows repeat, and an empty table gives an empty result.
        """
        texts = select_id_and_text(documents, id_col, text_col)
        return texts.select("doc_id", self.find(col("text")).alias("secrets"))


def label_samples(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_documents: int = 1000,
    max_words: int = 20_000,
) -> DataFrame:
    """Labelled strings for a corpus that has none: ``sample`` and ``is_random``.

    Up to ``max_words`` distinct words are drawn from ``max_documents`` documents, by hash. Each is
    joined with common programming words into an identifier, and hashed into a random string.
    """
    texts = select_id_and_text(documents, id_col, text_col)
    chosen = texts.select("doc_id").orderBy(xxhash64("doc_id")).limit(max_documents)
    words = (
        texts.join(broadcast(chosen), "doc_id", "left_semi")
        .select(explode(regexp_extract_all("text", lit(r"(?U)\b[a-z]{2,24}\b"), 0)))
        .toDF("word")
        .distinct()
        .orderBy(xxhash64("word"))
        .limit(max_words)
    )
    word = col("word")
    both = [(_synthetic_identifier(word), False), (_random_string(word), True)]
    samples = [
        struct(text.alias("sample"), lit(label).alias("is_random"))
        for text, label in both
    ]
    return words.select(inline(array(*samples)))


def _synthetic_identifier(word: Column) -> Column:
    listed = (
        files(__package__).joinpath("resources/identifier_words.txt").read_text("utf-8")
    )
    common = split(lit(" ".join(listed.split())), " ")
    first, second, last = (_choose_by_hash(common, word, turn) for turn in range(3))
    parts = [first, word, second, last]
    number = pmod(xxhash64(word), lit(2100)).cast("string")
    styles = array(
        concat(*parts),
        concat(first, *map(initcap, parts[1:])),
        concat(*map(initcap, parts)),
        concat(*map(initcap, parts), number),
        upper(concat_ws("_", *parts)),
        upper(concat(*parts)),
        concat_ws("_", *parts),
        concat_ws("-", *parts, number),
        concat_ws("/", first, number, *parts[1:]),
        concat(word, repeat(_choose_by_hash(split(lit("-_/+xXA0"), ""), word, 3), 12)),
    )
    return _choose_by_hash(styles, word, 4)


def _random_string(word: Column) -> Column:
    hexadecimal = sha2(word, 256)
    base64 = substring(F.base64(unhex(hexadecimal)), 1, 40)
    base62 = translate(base64, "+/", "")
    styles = array(
        substring(hexadecimal, 1, 32),
        upper(substring(hexadecimal, 1, 32)),
        base64,
        translate(base64, "+/", "-_"),
        base62,
        upper(base62),
        lower(base62),
    )
    return _choose_by_hash(styles, word, 5)


def _choose_by_hash(choices: Column, word: Column, turn: int) -> Column:
    return choices[pmod(F.hash(word, lit(turn)), size(choices))]


def _mean_log_likelihood_ratio(token: Column, ratios: Column) -> Column:
    total = aggregate(
        _transition_indices(token), lit(0.0), lambda sum_, step: sum_ + ratios[step]
    )
    return try_divide(total, length(token))


def _transition_indices(token: Column) -> Column:
    """For each character, the number of the step from the state before it to its own."""

    def steps(states: Column) -> Column:
        def step(state: Column, at: Column) -> Column:
            return coalesce(get(states, at - 1), lit(0)) * _NUM_STATES + state

        return transform(states, step)

    characters = array_remove(split(token, ""), "")
    return bind(transform(characters, lambda c: instr(lit(ALPHABET), c)), steps)


def _transition_probabilities(counts: Counter) -> list[float]:
    """The chance of each step, given the state that it leaves."""
    leaving = Counter()
    for step, n in counts.items():
        leaving[step // _NUM_STATES] += n
    seen = [
        (counts[s] + 1 / _NUM_STATES) / (leaving[s // _NUM_STATES] + 1)
        for s in range(_NUM_STATES**2)
    ]
    return [(1 - _SMOOTHING) * share + _SMOOTHING / _NUM_STATES for share in seen]
