"""Column expressions for normalizing, rewriting and classifying keys and names."""

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    create_map,
    from_json,
    initcap,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    transform,
    trim,
    try_element_at,
    upper,
    when,
)

from tallymap.functions import ColumnOrName, as_column

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_RULES_TYPE = (
    "array<struct<rule_no:bigint,name_contains:string,old_text:string,new_text:string>>"
)


class NameRule(NamedTuple):
    """Rule that replaces ``old_text`` (the whole name if ``None``) with ``new_text`` in names containing ``name_contains``."""

    rule_no: int
    name_contains: str
    old_text: str | None
    new_text: str


def normalize_key(key: ColumnOrName, strip_chars: str = ".-") -> Column:
    """Cast a key to string and remove all ``strip_chars``. Case, spaces and leading zeros are preserved."""
    cleaned = as_column(key).cast("string")
    for character in strip_chars:
        cleaned = replace(cleaned, lit(character))
    return cleaned


def apply_rules(name: ColumnOrName, rules: Sequence[NameRule]) -> Column:
    """Apply each rule once, in order, to the previous rule's output. Matching is literal.

    Returns a struct of ``clean_name`` and ``rules_fired``. Implemented as a fold so that expression depth does not
    grow with the number of rules.
    """

    def apply_rule(acc: Column, rule: Column) -> Column:
        current_name = acc["clean_name"]
        new_name = when(rule["old_text"].isNull(), rule["new_text"]).otherwise(
            replace(current_name, rule["old_text"], rule["new_text"])
        )
        updated_acc = _rule_result(
            new_name, array_append(acc["rules_fired"], rule["rule_no"])
        )
        return when(
            current_name.contains(rule["name_contains"]), updated_acc
        ).otherwise(acc)

    rules_array = from_json(
        lit(json.dumps([dict(zip(NameRule._fields, rule)) for rule in rules])),
        _RULES_TYPE,
    )
    return aggregate(
        rules_array,
        _rule_result(as_column(name), array().cast("array<bigint>")),
        apply_rule,
    )


def _rule_result(name: Column, rules_fired: Column) -> Column:
    return struct(name.alias("clean_name"), rules_fired.alias("rules_fired"))


def title_case(text: ColumnOrName) -> Column:
    """Title-case each run of cased letters: ``OAK'S 3RD`` becomes ``Oak'S 3Rd``."""
    runs = regexp_extract_all(text, lit(f"[{_CASED}]+|[^{_CASED}]+"), 0)
    return array_join(transform(runs, lambda run: initcap(run)), "")


def normalize_name(name: ColumnOrName) -> Column:
    """Uppercase a name, collapse repeated spaces and trim it. Accents are preserved."""
    return trim(regexp_replace(upper(name), " +", " "))


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none match."""
    return coalesce(
        *[when(condition, label) for label, condition in conditions.items()],
        lit(default),
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the labels of all true conditions, in order."""
    return array_compact(
        array(*[when(condition, label) for label, condition in conditions.items()])
    )


def classify(
    text: ColumnOrName,
    keywords: Mapping[str, str],
    default: str,
    if_null: str | None = None,
) -> Column:
    """Return the label of the first matching keyword, ``default`` if none match, or ``if_null`` if ``text`` is null."""
    text = as_column(text)
    matches = [
        when(text.contains(keyword), label) for keyword, label in keywords.items()
    ]
    return when(text.isNull(), lit(if_null)).otherwise(coalesce(*matches, lit(default)))


def lookup(key: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in a small static ``mapping``, returning null if it is missing."""
    return try_element_at(
        create_map(*[lit(part) for entry in mapping.items() for part in entry]),
        as_column(key),
    )
