"""Generate training examples for the span model when no annotated data is available.

Most examples are sentences with one synthetic value: either PII or a non-PII look-alike. In the
templates below, ``#`` is a digit, ``%`` a digit from 2 to 9, ``~`` a hex digit, ``^`` a lowercase
letter and ``*`` any letter or digit.
"""

import math
import random
import string
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.llm.batches import map_slices
from reelfit.llm.columns import text_or_empty
from reelfit.llm.pii_candidates import (
    CUES,
    NON_PII_CUES,
    iban_remainder,
    luhn_remainder,
    find_candidate_spans,
)
from reelfit.llm.training import sample_by_hash
from reelfit.operators.skew import repartition_for_parallelism

# Templates that are PII even without a cue word.
UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "^^^^^ [at] ^^^^^^ [dot] ^^^",
        "^^^.^^^^#(at)^^^^^.^^",
        "^^é^^^@^^^^^^^.^^^",
    ),
    "ip": (
        "2~~~:~~~:~~~~:~:~~~~:~~~:~~~~:~~~~",
        "2~~~:~~~~:~~::~~~",
        "2~~~:~~~::~~~~:~~~:~~~~",
    ),
    "card": (
        "37## ###### #####",
        "34#############",
        "4###.####.####.####",
        "36##-######-####",
    ),
    "phone": (
        *(
            "(%##) %##-####",
            "%##-%##-####",
            "%##.%##.####",
            "1-8##-%##-####",
            "0%## %######",
        ),
        *("0% ## ## ## ##", "0%#/%#######", "0%# #### ####"),
        *("00%# %## #######", "+(%#) %## %####"),
    ),
    "ssn": ("###-##-####",),
    "iban": (
        "DE00 #### #### #### #### ##",
        "FR00#######################",
        "ES00" + " ####" * 5,
    ),
    "secret": ("^^_^^^^_" + "*" * 24, "^^^_" + "*" * 36),
}
# Templates that are PII only when accompanied by a cue word.
AMBIGUOUS_TEMPLATES = {
    "phone": ("%#########", "%##-####", "%## ### ###", "%## %## ####"),
    "ssn": ("#########", "### ## ####"),
    "secret": (
        "~" * 24,
        "~" * 32,
        "~" * 40,
        "~" * 64,
        "*" * 20,
        "*" * 32,
        "*" * 43 + "=",
    ),
}
NON_PII_TEMPLATES = (
    *(
        "20##-0%-1#",
        "1#.0%.19##",
        "0%/2#/20##",
        "20##-1#-2# 1#:2#:3#",
        "1#:0#:4#",
        "19##-20##",
    ),
    *("978-#-###-#####-#", "978##########", "1############", "% ### ###", "%#.###.###"),
    *(
        "%####.##",
        "%######",
        "%#######",
        "## ## ## # ## ###",
        "19## 19## 20## 20##",
        "(19##-20##)",
    ),
    *(
        "#.#.####.####",
        "###-#######-#######",
        "~~~~~~~~-~~~~-4~~~-~~~~-~~~~~~~~~~~~",
        "#" * 22,
    ),
    *("AB############", "^^^^/^^^^^/20##/^^^^^^^-^^^", "^^^^^_^^^^^^_^^^^^^_v#"),
    *("#.#######", "%# @ #.##", "~~:~~:~~", "10.####/^^^^.20##.#####"),
)

_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "~": "0123456789abcdef",
    "^": string.ascii_lowercase,
    "*": string.ascii_letters + string.digits,
}
_CONNECTORS_BEFORE = (
    " ",
    ": ",
    " = ",
    "=",
    ' = "',
    '": "',
    " is ",
    " no. ",
    " number ",
    " me on ",
)
_CONNECTORS_AFTER = (" ", " (", " is my ", " is the ", " - ")
_ENDINGS = (" ", " ", ". ", ", ", "\n", '" ', ") ", "! ")
# Numeric kinds with no checksum, where a non-PII cue overrides even an unambiguous template.
_NO_CHECKSUM_KINDS = ("phone", "ssn")
_CHECKSUM_KINDS = ["card", "iban"]
_CARD_ISSUERS = "3456"
_SPANS_SCHEMA = "spans array<struct<kind string, start int, end int>>"


def generate_corpus_examples(
    docs: DataFrame, n_examples: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate rows of ``text``, ground-truth ``spans`` and annotated ``kinds`` from a corpus.

    Samples about ``n_examples`` documents (all of them if there are fewer) and inserts about
    ``n_examples`` synthetic values between their words. Card numbers and IBANs already in the
    documents also become examples, labelled by checksum validation.

    Null or empty texts yield values without context. Context words can come from anywhere in a long
    text. Duplicate rows yield identical examples, other columns are ignored, and empty input returns
    an empty DataFrame.
    """
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    examples_per_text = math.ceil(n_examples / max(texts.count(), 1))
    sample_key = F.coalesce(F.col("doc_id").cast("string").cast("binary"), "text")
    sampled_df = repartition_for_parallelism(
        sample_by_hash(texts, n_examples, F.lit(seed), sample_key), "ticket"
    )

    def generate_for_text(text: str, rng: random.Random) -> list[tuple]:
        spans = [
            span for span in find_candidate_spans(text) if span.kind in _CHECKSUM_KINDS
        ]
        true_spans = [
            span[:3]
            for span in spans
            if _passes_checksum(span.kind, text[span.start : span.end])
        ]
        # Drop words with digits or symbols so the context cannot introduce unlabelled PII.
        words = [word for word in text.split() if word.rstrip(".,;!?").isalpha()]
        synthetic_examples = [
            (*_generate_sentence(rng, words), None) for _ in range(examples_per_text)
        ]
        return synthetic_examples + [(text, true_spans, _CHECKSUM_KINDS)] * bool(spans)

    def generate_batch(rows: pa.StructArray) -> dict:
        pairs = zip(*(field.to_pylist() for field in rows.flatten()))
        examples = [
            generate_for_text(raw.decode(errors="replace"), random.Random(row_seed))
            for raw, row_seed in pairs
        ]
        return {"examples": examples}

    schema = (
        f"examples array<struct<text string, {_SPANS_SCHEMA}, kinds array<string>>>"
    )
    generated = map_slices(
        F.struct("text", "ticket"), schema, lambda: generate_batch
    ).alias("made")
    return sampled_df.select(generated).selectExpr("inline(made.examples)")


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate ``text`` and ground-truth ``spans`` without a corpus. Deterministic for a given seed."""

    def generate_example(rng: random.Random) -> tuple:
        return _generate_sentence(
            rng, [_fill_template("^" * rng.randint(1, 9), rng) for _ in range(12)]
        )

    def generate_batch(row_ids: pa.Array) -> dict:
        rows = [
            generate_example(random.Random(f"{seed}:{row_id}"))
            for row_id in row_ids.to_pylist()
        ]
        return dict(zip(("text", "spans"), zip(*rows)))

    examples = map_slices(
        F.col("id"), f"text string, {_SPANS_SCHEMA}", lambda: generate_batch
    ).alias("example")
    return spark.range(n_examples).select(examples).select("example.*")


def _generate_sentence(rng: random.Random, words: list[str]) -> tuple[str, list[tuple]]:
    """Insert a synthetic value into a slice of ``words``, optionally with a cue before or after it."""
    start = rng.randint(0, max(len(words) - 12, 0))
    context_words = iter(words[start : start + 16])

    def take_words(max_words: int) -> str:
        return "".join(
            f"{word} " for word in islice(context_words, rng.randint(0, max_words))
        )

    kind, template, cue, conflicting_cue = _choose_case(rng)
    value = _with_check_digits(kind, _fill_template(template, rng))
    prefix = take_words(6)
    suffix = ""
    layout_draw = rng.random()
    if cue and layout_draw < 0.25:
        suffix = rng.choice(_CONNECTORS_AFTER) + cue
    elif cue and layout_draw < 0.4:
        prefix += f"{cue} {take_words(3)[-24:]}"
    elif cue:
        # When two cues conflict, the one closer to the value determines the label.
        prefix += (
            f"{conflicting_cue} {take_words(2)}" * (layout_draw > 0.85)
            + cue
            + rng.choice(_CONNECTORS_BEFORE)
        )
    text = prefix + value + suffix
    text += (rng.choice(_ENDINGS) + take_words(6)) * (rng.random() < 0.9)
    spans = [(kind, len(prefix), len(prefix) + len(value))] if kind else []
    use_uppercase = rng.random() < 0.1 and len(text.upper()) == len(text)
    return text.upper() if use_uppercase else text, spans


def _choose_case(rng: random.Random) -> tuple[str | None, str, str | None, str]:
    """Sample a kind (``None`` for non-PII), a template, an optional cue and a conflicting cue."""
    draw = rng.random()
    non_pii_cue = rng.choice(NON_PII_CUES)
    templates_by_kind = AMBIGUOUS_TEMPLATES if draw < 0.65 else UNAMBIGUOUS_TEMPLATES
    kind, template = rng.choice(
        [
            (kind, template)
            for kind, templates in templates_by_kind.items()
            for template in templates
        ]
    )
    pii_cue = rng.choice(CUES[kind])
    if draw < 0.3:
        return (
            None,
            rng.choice(NON_PII_TEMPLATES),
            rng.choice([None, non_pii_cue]),
            pii_cue,
        )
    if rng.random() < 0.5:
        return kind, template, pii_cue, non_pii_cue
    if templates_by_kind is AMBIGUOUS_TEMPLATES:
        return None, template, rng.choice([None, non_pii_cue]), pii_cue
    if kind in _NO_CHECKSUM_KINDS and template[0] not in "(+" and rng.random() < 0.3:
        return None, template, non_pii_cue, pii_cue
    return kind, template, None, non_pii_cue


def _passes_checksum(kind: str, value: str) -> bool:
    if kind == "iban":
        return iban_remainder(value) == 1
    return (
        value[0] in _CARD_ISSUERS
        and luhn_remainder("".join(filter(str.isdigit, value))) == 0
    )


def _fill_template(template: str, rng: random.Random) -> str:
    return "".join(
        rng.choice(_ALPHABETS.get(character, character)) for character in template
    )


def _with_check_digits(kind: str | None, value: str) -> str:
    if kind == "card":
        digits = "".join(filter(str.isdigit, value[:-1]))
        return value[:-1] + str(-luhn_remainder(digits + "0") % 10)
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
    return value
