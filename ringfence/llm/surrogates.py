"""Replace PII with keyed surrogates of the same type, using DataFrame functions only.

An *entity* is a kind and a normalised value: a card number is the same entity with or without spaces. Each entity in
the corpus maps to one surrogate, which preserves referential integrity. A surrogate is derived from an HMAC of the
entity and preserves its format, script and gender. It is regenerated if it collides with a real entity or another
surrogate, so distinct entities remain distinct.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    conv,
    expr,
    flatten,
    format_string,
    left,
    length,
    lit,
    lower,
    map_contains_key,
    map_from_entries,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    substr,
    substring,
    transform,
    translate,
    try_element_at,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from ringfence.llm.personal_data import (
    MENTION_FORMATS,
    GIVEN_NAMES,
    HEX_ALPHABETS,
    SECRET_ALPHABETS,
    SURNAME_ENDING,
    WORD_ALPHABETS,
    mention_pattern,
    surname_pattern,
)
from ringfence.llm.rows import KEY, join_doc_results, key_columns, unpack_doc
from ringfence.operators.joins import (
    with_pushdown_barrier,
    skew_aware_join,
    set_signature,
)
from ringfence.session import materialize, materialize_step

_ENTITY_KEY = ["kind", "value"]
# Numeric kinds are normalised by stripping separators, and text kinds by lowercasing.
_NUMERIC_KINDS = ("card", "iban", "national_id", "phone")
_TEXT_KINDS = ("email", "given_name", "surname", "ipv6", "mac_address")
# Short words have few possible surrogates, so a syllable is appended each time this many attempts fail.
_DRAWS_PER_LENGTH = 4


def pseudonymize(
    docs: DataFrame, key: str | None = None, max_attempts: int = 64
) -> DataFrame:
    """Replace PII in ``text`` with surrogates, adding the count ``n_replaced`` and the distinct, sorted ``kinds``.

    Detects e-mail, IP and MAC addresses, phone, card, bank account and national id numbers, access keys
    and assigned secrets, known given names, and surnames that follow such a name or a title. Standalone
    occurrences of a detected surname in the same text are also replaced. Null texts and texts without
    matches are unchanged. The result is deterministic for a given ``key`` and corpus; keep the key as secret
    as the data. Raises ``ValueError`` if an entity has no collision-free surrogate after ``max_attempts``.
    """

    def build_replacements() -> DataFrame:
        parts = materialize(find_mentions(docs))
        surrogate_lookup = assign_surrogates(
            parts.filter("kind IS NOT NULL").select(_ENTITY_KEY).distinct(),
            key,
            max_attempts,
        )
        formatted_parts = skew_aware_join(
            parts, surrogate_lookup, _ENTITY_KEY, "left"
        ).withColumn("new", _apply_original_format())
        parts_by_mention = formatted_parts.repartition(*KEY).groupBy(*KEY, "mention")
        replacements = parts_by_mention.agg(
            array_join(sort_array(collect_set(struct("part", "new")))["new"], "").alias(
                "new"
            ),
            collect_set("kind").alias("kinds"),
            collect_set(when(col("kind") == "surname", struct("written", "new"))).alias(
                "surnames"
            ),
        )
        return replacements.groupBy(KEY).agg(
            sort_array(collect_list(struct("mention", "new")))["new"].alias("new"),
            sort_array(_collect_distinct_elements("kinds")).alias("kinds"),
            map_from_entries(_collect_distinct_elements("surnames")).alias("surnames"),
        )

    return _replace_mentions(
        join_doc_results(docs, materialize_step(docs.sparkSession, build_replacements))
    )


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return a row per document ``KEY``, ``mention`` and ``part``, with its raw text (``written``) and any entity."""
    matches = regexp_extract_all("text", lit(mention_pattern()), 0)
    mentions = docs.select(*key_columns(), "text").select(
        *KEY, posexplode(matches).alias("mention", "whole")
    )
    parse_exprs = []
    for fmt in (fmt for formats in MENTION_FORMATS.values() for fmt in formats):
        capture_pattern = r"\A" + "".join(f"({pattern})" for pattern, _ in fmt) + r"\z"
        parts = [
            struct(
                lit(kind).cast("string").alias("kind"),
                regexp_extract("whole", capture_pattern, group).alias("written"),
            )
            for group, (_, kind) in enumerate(fmt, 1)
        ]
        parse_exprs.append(when(col("whole").rlike(capture_pattern), array(*parts)))
    kind = col("piece.kind")
    original = col("piece.written")
    value = when(kind.isin(*_NUMERIC_KINDS), regexp_replace(original, "[^0-9A-Z]", ""))
    value = value.when(kind.isin(*_TEXT_KINDS), lower(original)).otherwise(original)
    exploded_parts = mentions.select(
        *KEY, "mention", posexplode(coalesce(*parse_exprs)).alias("part", "piece")
    )
    return exploded_parts.select(
        *KEY, "mention", "part", kind, original, value.alias("value")
    )


def assign_surrogates(
    entities: DataFrame, key: str | None = None, max_attempts: int = 64
) -> DataFrame:
    """Assign a unique ``surrogate`` to each of the distinct ``entities`` (``kind``, ``value``).

    There are too few given names to avoid real ones, so they are permuted within each script and gender.
    If ``key`` is omitted, a hash of all entities is used instead. That key is secret only as long as the
    entities cannot all be guessed, and it produces different surrogates when the corpus changes.
    """
    entities = materialize(entities)
    key = key or str(tuple(entities.agg(set_signature(*_ENTITY_KEY)).first()[0]))
    assigned = entities.filter("kind = 'given_name'").withColumn(
        "surrogate", _build_given_name_mapping(key)[col("value")]
    )
    pending = entities.filter("kind != 'given_name'")
    join_keys = ["kind", "surrogate"]
    for attempt in range(max_attempts):
        if pending.isEmpty():
            break
        candidates = materialize(_generate_candidates(pending, key, attempt))
        reserved = entities.toDF(*join_keys).union(assigned.select(join_keys))
        accepted = (
            candidates.join(reserved, join_keys, "left_anti")
            .groupBy(join_keys)
            .agg(F.min("value").alias("value"))
        )
        accepted = materialize(accepted)
        assigned = assigned.unionByName(accepted)
        pending = candidates.join(accepted, _ENTITY_KEY, "left_anti").select(
            _ENTITY_KEY
        )
    else:
        if not pending.isEmpty():
            raise ValueError(
                f"Some entities found no free surrogate in {max_attempts} draws"
            )
    return assigned


def _collect_distinct_elements(array_col: str) -> Column:
    return array_distinct(flatten(collect_list(array_col)))


def _replace_mentions(joined: DataFrame) -> DataFrame:
    """Replace each ``doc``'s mentions with their ``new`` values, and replace standalone ``surnames`` between them."""
    surnames = col("surnames")
    has_mentions = col("new").isNotNull()

    def extract_surname_candidates(gap: Column) -> Column:
        return regexp_extract_all(gap, lit(surname_pattern()), 0)

    def replace_surnames(gap: Column) -> Column:
        words = transform(
            extract_surname_candidates(gap),
            lambda word: coalesce(try_element_at(surnames, word), word),
        )
        return when(
            size(surnames) > 0, _interleave_text(split(gap, surname_pattern()), words)
        ).otherwise(gap)

    gaps = when(has_mentions, split("doc.text", mention_pattern()))
    split_docs = with_pushdown_barrier(
        joined, ["doc", "new", "kinds", "surnames"], gaps=gaps
    )
    standalone_surnames = F.filter(
        flatten(transform("gaps", extract_surname_candidates)),
        lambda word: map_contains_key(surnames, word),
    )
    n_standalone = when(size(surnames) > 0, size(standalone_surnames)).otherwise(0)
    return unpack_doc(
        split_docs,
        text=when(
            has_mentions,
            _interleave_text(transform("gaps", replace_surnames), col("new")),
        ).otherwise(col("doc.text")),
        n_replaced=when(has_mentions, size("new") + n_standalone)
        .otherwise(0)
        .cast("bigint"),
        kinds=expr("coalesce(kinds, array())"),
    )


def _interleave_text(gaps: Column, replacements: Column) -> Column:
    """Interleave ``gaps`` and ``replacements`` into a single string."""
    return array_join(
        zip_with(
            gaps, replacements, lambda gap, replacement: concat_ws("", gap, replacement)
        ),
        "",
    )


def _build_given_name_mapping(key: str) -> Column:
    """Build a map of given names from a keyed cyclic permutation of each group, so no name maps to itself."""
    mapping = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            map(str.lower, names),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        mapping.update(zip(cycle, cycle[1:] + cycle[:1]))
    return str_to_map(lit(",".join(map(":".join, mapping.items()))))


def _generate_candidates(entities: DataFrame, key: str, attempt: int) -> DataFrame:
    """Generate a candidate ``surrogate`` for each entity in the given attempt.

    The suffix (``tail``) is stable across attempts and handled separately, so that gendered forms of a surname
    still share a stem and addresses at one e-mail domain still share a domain.
    """
    kind, value = col("kind"), col("value")
    suffix = when(kind == "email", regexp_extract(value, "@.*", 0))
    suffix = suffix.when(
        kind == "surname", regexp_extract(value, SURNAME_ENDING, 0)
    ).otherwise("")
    stem = left(value, length(value) - length(suffix))
    seeded = with_pushdown_barrier(
        entities,
        _ENTITY_KEY,
        stem=stem,
        tail=suffix,
        seed=_hmac(
            key,
            concat_ws(
                ":", kind, lit(attempt), when(kind == "surname", stem).otherwise(value)
            ),
        ),
        tail_seed=_hmac(key, suffix),
    )
    new_stem = _randomize_characters(
        concat("stem", lit("an" * (attempt // _DRAWS_PER_LENGTH))),
        "seed",
        WORD_ALPHABETS,
    )
    domain, tld = (regexp_extract("tail", r"(.*)(\.[^.]*)", group) for group in (1, 2))
    digits = _randomize_characters(value, "seed", WORD_ALPHABETS[:1])
    octets = [
        _seeded_random_int(223, "seed", 0) + 1,
        _seeded_random_int(256, "seed", 1),
        _seeded_random_int(256, "seed", 2),
        _seeded_random_int(254, "seed", 3) + 1,
    ]
    hex_digits = _randomize_characters(value, "seed", HEX_ALPHABETS)
    candidates_by_kind = {
        "surname": concat(new_stem, "tail"),
        "email": concat(
            new_stem, _randomize_characters(domain, "tail_seed", WORD_ALPHABETS), tld
        ),
        "secret": _randomize_characters(value, "seed", SECRET_ALPHABETS),
        "ipv6": hex_digits,
        "mac_address": hex_digits,
        "iban": _build_iban(substring(value, 1, 2), substr(digits, lit(5))),
        "ip": concat_ws(".", *octets),
        "card": _append_luhn_digit(
            concat(substring(value, 1, 1), substring(digits, 2, length(value) - 2))
        ),
        "phone": concat(
            (_seeded_random_int(8, "seed", -1) + 2).cast("string"),
            substr(digits, lit(2)),
        ),
        "national_id": digits,
    }
    surrogate = coalesce(
        *(
            when(kind == name, candidate)
            for name, candidate in candidates_by_kind.items()
        )
    )
    return seeded.select(*_ENTITY_KEY, surrogate.alias("surrogate"))


def _hmac(key: str, message: Column) -> Column:
    """Compute HMAC-SHA256 (RFC 2104), keyed with the SHA-256 digest of ``key``."""
    key_block = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    for pad in (0x36, 0x5C):
        message = unhex(
            sha2(
                concat(
                    lit(bytes(byte ^ pad for byte in key_block)), message.cast("binary")
                ),
                256,
            )
        )
    return message


def _seeded_random_int(bound: int, seed_col: str, position: Column | int) -> Column:
    return pmod(xxhash64(seed_col, lit(position)), lit(bound)).cast("int")


def _randomize_characters(
    text: Column, seed_col: str, alphabets: Sequence[tuple[str, str]]
) -> Column:
    def replace_character(character: Column, position: Column) -> Column:
        choices = (
            when(
                character.rlike(pattern),
                substring(
                    lit(alphabet),
                    _seeded_random_int(len(alphabet), seed_col, position) + 1,
                    1,
                ),
            )
            for pattern, alphabet in alphabets
        )
        return coalesce(*choices, character)

    return array_join(transform(split(text, ""), replace_character), "")


def _append_luhn_digit(payload: Column) -> Column:
    """Append the Luhn check digit."""

    def apply_luhn_weight(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = aggregate(
        transform(split(reverse(payload), ""), apply_luhn_weight),
        lit(0),
        lambda acc, x: acc + x,
    )
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _build_iban(country: Column, account: Column) -> Column:
    """Build an IBAN with ISO 13616 check digits, which treat letters as the numbers 10 to 35."""

    def update_mod97(acc: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (acc * when(number < 10, 10).otherwise(100) + number) % 97

    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_mod97
    )
    return format_string("%s%02d%s", country, 98 - remainder, account)


def _apply_original_format() -> Column:
    """Apply the separators and casing of a part's original text (``written``) to its ``surrogate``."""
    kind = col("kind")
    original = col("written")
    surrogate = col("surrogate")
    with_separators = _interleave_text(
        split(original, "[0-9A-Z]"), split(surrogate, "")
    )
    with_casing = zip_with(
        split(original, ""),
        split(surrogate, ""),
        lambda old, new: when(old != lower(old), upper(new)).otherwise(new),
    )
    formatted = when(kind.isin(*_NUMERIC_KINDS), with_separators).when(
        kind.isin(*_TEXT_KINDS), array_join(with_casing, "")
    )
    return coalesce(formatted, surrogate, original)
