"""Pseudonymize personal data (PII) with synthetic surrogates, using only built-in Spark functions.

Each surrogate is derived from an HMAC of its entity and preserves the entity's kind, format, script and gender. A
single corpus-wide mapping ensures that all mentions of an entity get the same surrogate, that surrogates are unique,
and that none collides with a real value in the corpus. Given names are exempt from the last rule: they are permuted.
"""

import hmac

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.columns import first_match, let
from wardhouse.functions.hashing import hmac_sha256
from wardhouse.llm import entities
from wardhouse.llm.entities import GIVEN_NAMES, GivenNames
from wardhouse.llm.steps import (
    join_without_broadcast,
    pack_columns,
    row_key,
    store,
    unpack_columns,
)
from wardhouse.operators.frames import union_all
from wardhouse.operators.joins import Salt, lookup

_MAX_ATTEMPTS = 40
_ATTEMPTS_PER_LENGTH = 3

# Inclusive bounds of the character ranges used for randomization: digits, Latin, Cyrillic, Greek,
# Hebrew, Arabic, Devanagari, Hiragana, Katakana, Han and Hangul.
_ALPHABETS = "09 az AZ ая АЯ αω ΑΡ ΣΩ את اغ في कह ぁん ァン 一龥 가힣".split()

# Consonants, vowels, and masculine and feminine endings for synthetic surnames.
_SURNAME_PARTS_BY_SCRIPT = {
    "Latin": ("bcdfghklmnprstvz", "aeiou", "n", "n"),
    "Cyrillic": ("бвгдзклмнпрстф", "аеиоу", "нов", "нова"),
    "Greek": ("βγδζκλμνπρστφχ", "αειο", "κης", "κη"),
}
_FEMININE_ENDING = "[аяαηήυύ]$"


def _pseudorandom_index(n_choices: Column | int, *position: Column) -> Column:
    """Return an index in [0, `n_choices`) derived from the row's `digest` and the position within the surrogate."""
    return F.pmod(F.xxhash64("digest", *position), n_choices).cast("int")


def _interleave(segments: Column, values: Column) -> Column:
    return F.array_join(
        F.flatten(
            F.zip_with(segments, values, lambda segment, value: F.array(segment, value))
        ),
        "",
    )


def _randomize_characters(text: Column) -> Column:
    """Randomize each letter and digit, preserving its alphabet and case. Hexadecimal strings stay hexadecimal."""

    def char_range(first: str, last: str) -> Column:
        return F.array(F.lit(ord(first)), F.lit(ord(last) - ord(first) + 1))

    def randomize_text(is_hexadecimal: Column) -> Column:
        def randomize_character(character: Column, position: Column) -> Column:
            def sample_character(alphabet: Column) -> Column:
                return F.decode(
                    F.unhex(
                        F.lpad(
                            F.hex(
                                alphabet[0] + _pseudorandom_index(alphabet[1], position)
                            ),
                            4,
                            "0",
                        )
                    ),
                    "UTF-16BE",
                )

            cases = [
                (is_hexadecimal & character.between(*bounds), char_range(*bounds))
                for bounds in ("af", "AF")
            ]
            cases += [
                (character.between(*bounds), char_range(*bounds))
                for bounds in _ALPHABETS
            ]
            cases += [
                (character.rlike(r"\p{Lu}"), char_range(*"AZ")),
                (character.rlike(r"\p{L}"), char_range(*"az")),
            ]
            return F.coalesce(let(first_match(cases), sample_character), character)

        return F.array_join(F.transform(F.split(text, ""), randomize_character), "")

    return let(text.rlike("^[0-9a-fA-F]+$"), randomize_text)


def _append_luhn_digit(digits: Column) -> Column:
    """Append the Luhn check digit to `digits`."""

    def luhn_value(digit: Column, from_right: Column) -> Column:
        return (
            F.when(from_right % 2 == 0, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), luhn_value),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.concat(digits, F.pmod(-total, 10).cast("string"))


def _build_iban(country: Column, account: Column) -> Column:
    """Build an IBAN with valid check digits (ISO 13616) from a country code and an account number."""

    def update_mod97(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_mod97
    )
    return F.format_string("%s%02d%s", country, 98 - remainder, account)


def _generate_surname(entity: Column, n_syllables: int) -> Column:
    def generate_part(part: Column, part_index: Column) -> Column:
        def build_name(
            consonants: str, vowels: str, masculine: str, feminine: str
        ) -> Column:
            letters = [
                F.substring(
                    F.lit(choices),
                    _pseudorandom_index(len(choices), part_index, F.lit(position)) + 1,
                    1,
                )
                for position, choices in enumerate([consonants, vowels] * n_syllables)
            ]
            return F.concat(
                *letters,
                F.when(part.rlike(_FEMININE_ENDING), feminine).otherwise(masculine),
            )

        scripts = [
            (part.rlike(rf"\p{{Is{script}}}"), build_name(*parts))
            for script, parts in _SURNAME_PARTS_BY_SCRIPT.items()
        ]
        return first_match(scripts, build_name(*_SURNAME_PARTS_BY_SCRIPT["Latin"]))

    return F.array_join(F.transform(F.split(entity, "-"), generate_part), "-")


def _next_given_name(entity: Column, secret: str, given_names: GivenNames) -> Column:
    """Return the next name of the same script and gender in a cyclic permutation keyed by the secret."""
    successors = {}
    for names in given_names.values():
        lowercase_names = {name.lower() for name in names}
        cycle = sorted(
            lowercase_names,
            key=lambda name: hmac.digest(secret.encode(), name.encode(), "sha256"),
        )
        if len(cycle) < 2 or lowercase_names & successors.keys():
            raise ValueError(
                "each list of given names needs at least two, and none that another list has"
            )
        successors |= zip(cycle, cycle[1:] + cycle[:1], strict=True)
    return F.create_map(*[F.lit(name) for pair in successors.items() for name in pair])[
        entity
    ]


def _propose_surrogates(
    pending_df: DataFrame, attempt: int, secret: str, given_names: GivenNames
) -> DataFrame:
    """Generate a candidate `surrogate` per `kind` and `entity`. Variable-length surrogates grow as retries increase."""

    def select_by_kind(choices: dict[str, Column], default: Column) -> Column:
        return first_match(
            ((F.col("kind") == kind, value) for kind, value in choices.items()), default
        )

    entity = F.col("entity")
    randomized = F.col("drawn")
    extra_length = attempt // _ATTEMPTS_PER_LENGTH
    padded_by_kind = {
        "email": F.concat(F.repeat(F.substring(entity, 1, 1), extra_length), entity),
        "secret": F.concat(entity, F.lit("0" * extra_length)),
    }
    hextets = [
        F.format_string("%x", _pseudorandom_index(2**16, F.lit(position)))
        for position in range(7)
    ]
    # Kinds not listed here only need per-character randomization.
    surrogate_by_kind = {
        "email": F.concat(
            F.regexp_replace(randomized, "[^.]+$", ""),
            F.substring_index(entity, ".", -1),
        ),
        "ip_address": F.concat_ws(
            ".",
            _pseudorandom_index(223) + 1,
            *[_pseudorandom_index(256, F.lit(position)) for position in range(3)],
        ),
        "ipv6_address": F.concat_ws(":", F.substring(entity, 1, 4), *hextets),
        "bank_account": _build_iban(
            F.substring(entity, 1, 2), F.substr(randomized, F.lit(5))
        ),
        "card": _append_luhn_digit(
            F.concat(F.substring(entity, 1, 2), F.substr(randomized, F.lit(4)))
        ),
        "phone": F.overlay(randomized, (_pseudorandom_index(8) + 2).cast("string"), 1),
        "access_key": F.overlay(
            randomized, F.regexp_extract(entity, f"^{entities.ACCESS_KEY_PREFIX}", 0), 1
        ),
        "given_name": _next_given_name(entity, secret, given_names),
        "surname": _generate_surname(entity, 3 + extra_length),
    }
    return (
        pending_df.withColumn(
            "digest",
            hmac_sha256(secret, F.concat_ws(":", F.lit(attempt), "kind", entity)),
        )
        .withColumn(
            "drawn", _randomize_characters(select_by_kind(padded_by_kind, entity))
        )
        .select(
            "kind",
            entity,
            select_by_kind(surrogate_by_kind, randomized).alias("surrogate"),
        )
    )


def choose_surrogates(
    mentions_df: DataFrame, secret: str, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Assign a `surrogate` to each distinct `kind` and `entity` in `mentions_df`.

    A candidate is rejected if it collides with a real value, an assigned surrogate, or the candidate of an entity that
    sorts earlier. Entities with rejected candidates are retried.
    """
    pending_df = store(mentions_df.select("kind", "entity").distinct())
    real_values_df = pending_df.filter("kind != 'given_name'").withColumnRenamed(
        "entity", "surrogate"
    )
    is_first = (
        F.row_number().over(
            Window.partitionBy("kind", "surrogate").orderBy(F.asc_nulls_first("entity"))
        )
        == 1
    )
    assigned_dfs = []
    for attempt in range(_MAX_ATTEMPTS):
        reserved_dfs = [real_values_df, *[df.drop("entity") for df in assigned_dfs]]
        combined_df = union_all(
            [
                _propose_surrogates(pending_df, attempt, secret, given_names),
                *reserved_dfs,
            ]
        )
        candidates_df = store(
            combined_df.withColumn("granted", is_first).filter(F.isnotnull("entity"))
        )
        assigned_dfs.append(candidates_df.filter("granted").drop("granted"))
        pending_df = candidates_df.filter("NOT granted")
        if pending_df.isEmpty():
            return union_all(assigned_dfs)
    raise RuntimeError(
        f"some entities found no free stand-in in {_MAX_ATTEMPTS} attempts"
    )


def _match_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format the surrogate with the mention's separators, country code and capitalization."""
    digits = entities.extract_digits(mention)
    new_digits = F.concat(
        F.left(digits, F.length(digits) - F.length(surrogate)), surrogate
    )
    is_uppercase = kind.isin(*entities.CASE_INSENSITIVE_KINDS) & (
        mention == F.upper(mention)
    )
    capitalized = F.translate(F.initcap(F.translate(surrogate, "-", " ")), " ", "-")
    cased = first_match(
        [
            (is_uppercase, F.upper(surrogate)),
            (kind.isin(*entities.NAME_KINDS), capitalized),
        ],
        surrogate,
    )
    format_cases = [
        (
            kind.isin(*entities.NUMBER_KINDS),
            _interleave(F.split(mention, "[0-9]"), F.split(new_digits, "")),
        ),
        (
            kind.isin(*entities.CODE_KINDS),
            _interleave(F.split(mention, r"\w"), F.split(cased, "")),
        ),
    ]
    return first_match(format_cases, cased)


def _find_mentions(texts_df: DataFrame, given_names: GivenNames) -> DataFrame:
    """Return one row per `mention` with its index (`place`), `kind` and `entity`. Only index 0 carries `names`."""
    mention, names = F.col("mention"), F.col("names")
    matches = F.regexp_extract_all("text", entities.mention_pattern(names), 0)
    return (
        texts_df.withColumn(
            "names", entities.extract_person_names(F.col("text"), given_names)
        )
        .select("key", names, F.posexplode(matches).alias("place", "mention"))
        .withColumn(
            "kind",
            entities.classify_mention(
                mention, F.array_contains(names, mention), given_names
            ),
        )
        .withColumn("entity", entities.normalize_mention(mention, F.col("kind")))
        .withColumn("names", F.when(F.col("place") == 0, names))
    )


def replace_personal_data(
    docs: DataFrame,
    secret: str,
    *,
    given_names: GivenNames = GIVEN_NAMES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace PII with surrogates and add a `replaced` column listing the kind of each replacement in text order.

    Covers names, emails, phone, card, bank account and national id numbers, IP and MAC addresses, access keys and
    labelled secrets. The result is deterministic for a given corpus and secret.

    Texts are never truncated. Text without PII, including empty or null text, is returned unchanged. Ids may be null
    or duplicated, and each input row produces exactly one output row. An existing `replaced` column is overwritten
    and all others are preserved. Empty input produces empty output.
    """
    packed_df = pack_columns(docs, key=row_key(id_column, text_column))
    text = F.col("row")[text_column]
    mentions_df = store(
        _find_mentions(packed_df.select("key", text.alias("text")), given_names)
    )
    surrogates_df = choose_surrogates(mentions_df, secret, given_names)
    replacement = _match_mention_format(
        F.col("mention"), F.col("kind"), F.col("surrogate")
    )
    edits_df = (
        lookup(
            mentions_df, surrogates_df, ["kind", "entity"], "inner", salt=Salt("key")
        )
        .select(
            "key",
            "names",
            F.struct("place", "kind", replacement.alias("spelled")).alias("edit"),
        )
        .groupBy("key")
        .agg(
            F.first("names", ignorenulls=True).alias("names"),
            F.sort_array(F.collect_set("edit")).alias("edits"),
        )
    )
    edited_text = _interleave(
        F.split(text, entities.mention_pattern(F.col("names"))), F.col("edits.spelled")
    )
    new_text = F.when(F.isnull("edits"), text).otherwise(edited_text)
    joined_df = join_without_broadcast(packed_df, edits_df, "key", "left")
    return unpack_columns(
        joined_df,
        **{text_column: new_text},
        replaced=F.coalesce("edits.kind", F.array()),
    )
