"""Synthetic training examples for corpora without PII annotations. All values are randomly generated."""

import re
import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymap.llm.pii.candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    KEY_PREFIXES,
    KINDS,
    iban_remainder,
)
from tallymap.llm.pii.patterns import Span, find_base_spans, extract_digits, passes_luhn
from tallymap.staging import stage

NUM_EXAMPLES = 12_000

# In a template, <d3> is three digits and <l4-9> is four to nine lower-case letters.
_ALPHABETS = {
    "d": string.digits,
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "h": "0123456789abcdef",
    "k": string.ascii_uppercase + "234567",
    "m": string.ascii_letters + string.digits,
    "p": string.ascii_letters + string.digits + "!#$%&*",
}
# Formats that are PII regardless of context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": [
        "<l3-9> [at] <l4-9> [dot] <l2-3>",
        "<l3-9>.<l3-9>(at)<l4-9>.<l2-3>",
        "<l3-9><d0-2> at <l4-9> dot <l2-3>",
        "<l3-9> @ <l4-9>.<l2-3>",
    ],
    "ip": [
        "<h4>:<h3-4>:<h4>:<h1-4>:<h1-4>:<h4>:<h3-4>:<h4>",
        "<h4>:<h3-4>::<h4>:<h1-4>",
    ],
    "card": [
        "4<d3>.<d4>.<d4>.<d4>",
        "5<d3> - <d4> - <d4> - <d4>",
        "4<d3> <d4> <d4> <d4>",
        "4<d15>",
        "37<d2>.<d6>.<d5>",
    ],
    "phone": [
        "(<d3>) <d3>-<d4>",
        "<d3>-<d3>-<d4>",
        "<d3>.<d3>.<d4>",
        "0<d1> <d2> <d2> <d2> <d2>",
        "0<d2> <d4> <d4>",
        "0<d2-4>/<d6-8>",
        "(+<d2>) <d3> <d3> <d3>",
        "+<d1-2> (<d3>) <d3>-<d4>",
        "+<d2> <d2-3> <d3-4> <d4>",
    ],
    "iban": [
        "DE00 <d4> <d4> <d4> <d4> <d2>",
        "GB00 <u4> <d4> <d4> <d4> <d2>",
        "FR00<d23>",
        "ES00<d20>",
    ],
    "national_id": ["<d3>-<d2>-<d4>"],
    "secret": [
        prefix + ("<k16>" if prefix.isupper() else "<m20-40>")
        for prefix in KEY_PREFIXES
    ],
}
# Formats that are PII only when preceded by a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "phone": ["<d9-11>", "<d3> <d3> <d3>", "<d3>-<d4>", "<d4> <d6-7>"],
    "national_id": ["<d9>", "<d3> <d2> <d4>"],
    "secret": [
        "<h16-24>",
        "<h32>",
        "<h40>",
        "<h64>",
        "<m16-44>",
        "<p8-20>",
        "<l5-9><d1-4>",
    ],
}
# Hard negatives: dates, times, amounts, versions, codes and words that resemble PII.
_NON_PII_TEMPLATES = [
    *(
        "20<d2>-0<d1>-1<d1>",
        "<d2>/<d2>/19<d2>",
        "<d2>.<d2>.20<d2>",
        "19<d2>-20<d2>",
        "<d2>:<d2>:<d2>",
    ),
    *(
        "<d1-2> <d3> <d3>",
        "<d1-5>.<d4-9>",
        "<d1>.<d1-2>.<d4-5>.<d1-4>",
        "<d1-3>.<d1-3>.<d1-3>.<d1-3>",
    ),
    *(
        "978-<d1>-<d3>-<d5>-<d1>",
        "<d12-20>",
        "<d1-2> <d1-2> <d1-2> <d1-2> <d1-2> <d1-2>",
        "<d4> <d4> <d4> <d4>",
    ),
    *(
        "<h8>-<h4>-<h4>-<h4>-<h12>",
        "<u2><d10-18>",
        "<u16-30>",
        "<u3-9>_<u3-9>_<u3-9>",
        "<u2><l14-24>",
    ),
    *(
        "<l4-9>_<l4-9>_<l4-9>",
        "<l4-9><u1><l4-9><u1><l4-9>",
        "<l6-14>",
        "<u1><l5-12>",
        "<l16-24><d1-2>",
    ),
    *(
        "https://<l4-9>.<l3>/<l3-12>",
        "<l3-9> at <l4-9>.<l2-3>",
        "<d1-3> @ <d1-2>.<d2>",
        "<l3>::<h3>",
    ),
]
_SEPARATORS = [" ", " ", ": ", "=", ' = "', '": "', " is ", " number ", " <d1-4> "]
_SUFFIXES = [" ", " ", ". ", ", ", "\n", " <d2>/<d2> ", " <d1-4> "]


def generate_synthetic_examples(
    spark: SparkSession, count: int = NUM_EXAMPLES
) -> DataFrame:
    """Generate ``count`` deterministic rows of ``text`` and ground-truth ``spans``.

    About half are hard negatives with no spans.
    """
    schema = StructType.fromDDL(
        "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [_generate_example(Random(seed)) for seed in batch["id"].to_pylist()],
                arrow_schema,
            )

    # Stage the result; otherwise a downstream Python task would need a second worker, which is never released.
    return stage(spark.range(count).mapInArrow(generate_batches, schema))


def _generate_example(rng: Random) -> dict:
    kind = rng.choice(KINDS)
    is_pii = rng.random() < 0.5
    keyword = rng.choice(CONTEXT_KEYWORDS[kind].split())
    non_pii_keyword = rng.choice(NON_PII_KEYWORDS.split())
    if kind in _AMBIGUOUS_TEMPLATES and rng.random() < 0.5:
        template = rng.choice(_AMBIGUOUS_TEMPLATES[kind])
        prefixes = [keyword] if is_pii else [non_pii_keyword, "<l2-9>"]
    elif is_pii:
        template = rng.choice(_UNAMBIGUOUS_TEMPLATES[kind])
        prefixes = [keyword, "<l2-9>"]
    else:
        template = rng.choice(_NON_PII_TEMPLATES)
        prefixes = [non_pii_keyword, "<l2-9>", f"{keyword} <l2-5> <l2-5> <l2-5>"]
    value = _fill_template(template, rng)
    if is_pii:
        value = _with_check_digits(kind, value)
    while not is_pii and find_base_spans(value):
        value = _fill_template(template, rng)
    separator = rng.choice(_SEPARATORS)
    before = _fill_template(f"<l2-9> <l2-9> {rng.choice(prefixes)}{separator}", rng)
    after = _fill_template(
        ('"' if separator.endswith('"') else "") + rng.choice(_SUFFIXES) + "<l2-9>", rng
    )
    spans = [Span(kind, len(before), len(before) + len(value))] if is_pii else []
    return {"text": before + value + after, "spans": spans}


def _fill_template(template: str, rng: Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        return "".join(
            rng.choices(
                _ALPHABETS[match[1]],
                k=rng.randint(int(match[2]), int(match[3] or match[2])),
            )
        )

    return re.sub(r"<(\w)(\d+)(?:-(\d+))?>", fill_placeholder, template)


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        return next(
            number
            for digit in string.digits
            if passes_luhn(extract_digits(number := value[:-1] + digit))
        )
    return (
        f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
        if kind == "iban"
        else value
    )
