"""Pseudonymise PII with keyed, format-preserving surrogates, using only DataFrame functions.

Mentions are normalised to entities, so all variants of an address or name share one surrogate
across the corpus. Each surrogate is derived from an HMAC of its entity, and regenerated if it
collides with a real value or another entity's surrogate. It is then formatted to match each mention.
"""

import hashlib
import hmac
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.errors import ValidationError
from tillroll.llm import corpus, entities
from tillroll.llm.corpus import ROW_KEY_COLUMNS

ENTITY_KEY_COLUMNS = ["kind", "value"]
MAX_ATTEMPTS = 40

# After this many collisions, assume the format's value space is nearly exhausted and widen it.
ATTEMPTS_PER_FORMAT = 4

# Maps each regex character class to its pool of replacement characters.
LETTER_CLASSES = {
    r"\d": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghjklmnprstvwz",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстхш",
    "[άέήίαεηιουωόύώ]": "αεηιου",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
}
HEX_CLASSES = {r"\d": "0123456789", "[a-f]": "abcdef"}

# Surname suffixes that are preserved because they indicate gender.
GENDERED_ENDINGS = "[oe]va?|ová|sk[aiy]|skaya|son|dóttir|[оеё]ва?|ина?|ск(?:ий|ая)|[οόηήαά]ς|ο[υύ]|[aаяαάηή]"


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in `text` with surrogates and add `n_replaced`, the number of mentions replaced.

    Detects email and IP addresses, phone, card and social security numbers, access keys, and names
    in Latin, Cyrillic and Greek script. Once a name is detected, standalone parts of it in the same
    document are also replaced. Surrogates are deterministic for a given corpus and `key`. The key
    is embedded in the query plan, so plans and event logs must be treated as secrets too.

    Texts without PII, including null and empty ones, are unchanged. Duplicate rows and rows with
    null or shared ids are each processed based on their own text.
    """
    mentions = corpus.materialize(find_mentions(docs))
    surrogates = assign_surrogates(mentions.select(*ENTITY_KEY_COLUMNS).distinct(), key)
    replacement = _match_mention_format(
        F.col("mention"), F.col("kind"), F.col("surrogate")
    )
    edit = F.struct(
        "place", replacement.alias("text"), (F.col("kind") != "none").alias("counts")
    )
    edits = (
        mentions.join(corpus.materialize(surrogates), ENTITY_KEY_COLUMNS)
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(
            F.sort_array(F.collect_set(edit)).alias("edits"),
            F.max("names").alias("names"),
        )
    )

    segments = F.split(
        corpus.sanitize_text("doc.text"), entities.mention_pattern(F.col("names"))
    )
    edited_text = _interleave(segments, F.col("edits.text"))
    num_replaced = F.size(F.filter("edits.counts", lambda is_replaced: is_replaced))
    return corpus.unnest_docs(
        corpus.join_on_row_keys(docs, corpus.materialize(edits)),
        text=F.when(F.isnull("edits"), F.col("doc.text")).otherwise(edited_text),
        n_replaced=F.greatest(num_replaced, F.lit(0)),
    )


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per mention, with the row keys, `place`, `mention`, `kind` and `value`.

    `names` is populated only on the first mention in each text.
    """
    texts_with_names = corpus.select_keyed_texts(docs).withColumn(
        "names", entities.extract_name_words(F.col("text"))
    )
    matches = F.regexp_extract_all("text", entities.mention_pattern(F.col("names")), 0)
    return (
        texts_with_names.select(
            *ROW_KEY_COLUMNS, "names", F.posexplode(matches).alias("place", "mention")
        )
        .withColumn("names", F.when(F.col("place") == 0, F.col("names")))
        .withColumn("kind", entities.classify_mention(F.col("mention")))
        .withColumn(
            "value", entities.normalize_mention(F.col("mention"), F.col("kind"))
        )
    )


def assign_surrogates(distinct_entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct (`kind`, `value`) pair a `surrogate` that is unique within its kind.

    Given names are permuted within their script and gender. All other surrogates differ from every
    real value of their kind. If two entities collide, the one with the smaller value takes priority.
    """
    distinct_entities = corpus.materialize(distinct_entities)
    needs_generation = ~F.col("kind").isin("given_name", "none")
    permuted_name = F.coalesce(
        F.try_element_at(_given_name_permutation(key), "value"), "value"
    )
    assigned = [
        distinct_entities.filter(~needs_generation).withColumn(
            "surrogate", permuted_name
        )
    ]
    pending = distinct_entities.filter(needs_generation)
    reserved = pending.toDF("kind", "surrogate")
    collision_window = Window.partitionBy("kind", "surrogate").orderBy(
        F.asc_nulls_first("value")
    )
    is_first = F.row_number().over(collision_window) == 1
    is_available = is_first & ~F.col("surrogate").isin(entities.given_names())
    for attempt in range(MAX_ATTEMPTS):
        candidates = _generate_candidates(pending, key, attempt).unionByName(
            reserved, allowMissingColumns=True
        )
        results = corpus.materialize(
            candidates.withColumn("won", is_available).filter("value IS NOT NULL")
        )
        assigned.append(results.filter("won").drop("won"))
        reserved = reserved.unionByName(assigned[-1].drop("value"))
        pending = results.filter("NOT won").select(*ENTITY_KEY_COLUMNS)
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assigned)
    raise ValidationError(f"{pending.count()} entities found no free surrogate")


def _given_name_permutation(key: bytes) -> Column:
    """Map each given name to the next in its HMAC-sorted pool: one-to-one, and never to itself."""
    names, successors = [], []
    for pool in entities.GIVEN_NAMES.values():
        sorted_names = sorted(
            pool.split(), key=lambda name: hmac.digest(key, name.encode(), "sha256")
        )
        names += sorted_names
        successors += sorted_names[1:] + sorted_names[:1]
    return F.map_from_arrays(
        *(F.split(F.lit(" ".join(name_list)), " ") for name_list in (names, successors))
    )


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of `message`."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_digest = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, inner_digest), 256)


def _generate_candidates(pending: DataFrame, key: bytes, attempt: int) -> DataFrame:
    """Generate this attempt's candidate surrogate for each pending entity."""
    value, seed = F.col("value"), F.col("seed")
    widening_level = attempt // ATTEMPTS_PER_FORMAT

    def derive_seed(text: Column) -> Column:
        return hmac_sha256(key, F.concat_ws(":", "kind", F.lit(attempt), text))

    def randomize_value(
        prefix_pattern: str = "", char_classes: dict[str, str] = LETTER_CLASSES
    ) -> Column:
        prefix, remainder = (
            F.regexp_extract(value, f"^({prefix_pattern})(.*)", group)
            for group in (1, 2)
        )
        return F.concat(prefix, _substitute_characters(remainder, seed, char_classes))

    def pad_and_randomize(text: Column) -> Column:
        return _substitute_characters(
            F.concat(text, F.lit("an" * widening_level)), seed, LETTER_CLASSES
        )

    stem, ending = (
        F.regexp_extract(value, f"^(..+?)({GENDERED_ENDINGS}|)$", n) for n in (1, 2)
    )
    user, host, suffix = (
        F.regexp_extract(value, r"^(.*)(@.*?)((?:(?<=[@.])example)?\.[^.]*)$", n)
        for n in (1, 2, 3)
    )
    card_payload = F.left(randomize_value(r"3\d|\d"), F.length(value) - 1)
    candidates_by_kind = {
        "email": F.concat(
            pad_and_randomize(user),
            _substitute_characters(host, F.col("host_seed"), LETTER_CLASSES),
            suffix,
        ),
        "phone": randomize_value(r"1|\d{3}"),
        "ipv4": _randomize_ipv4(value, seed, keep_widths=not widening_level),
        "ipv6": randomize_value(".", HEX_CLASSES),
        "social_security": randomize_value(),
        "card": F.concat(
            card_payload,
            (10 - entities.luhn_remainder(F.concat(card_payload, F.lit("0")))) % 10,
        ),
        "secret": F.when(
            value.rlike("^[0-9a-f-]+$"), randomize_value("", HEX_CLASSES)
        ).otherwise(randomize_value("a[ks]ia|gh._|")),
        "surname": F.concat(pad_and_randomize(stem), ending),
    }
    surrogate = F.coalesce(
        *(
            F.when(F.col("kind") == kind, expr)
            for kind, expr in candidates_by_kind.items()
        )
    )
    seeded = pending.withColumns(
        {"seed": derive_seed(value), "host_seed": derive_seed(host)}
    )
    return seeded.select(*ENTITY_KEY_COLUMNS, surrogate.alias("surrogate"))


def _seeded_index(seed: Column, position: Column, num_choices: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, position), F.lit(num_choices)).cast("int")


def _substitute_characters(
    text: Column, seed: Column, char_classes: dict[str, str]
) -> Column:
    """Replace each character within its class. Letters in other scripts get a nearby code point."""

    def substitute(character: Column, position: Column) -> Column:
        replacements = [
            F.when(
                character.rlike(pattern),
                F.split(F.lit(pool), "")[_seeded_index(seed, position, len(pool))],
            )
            for pattern, pool in char_classes.items()
        ]
        code_point = F.ascii(character).bitwiseXOR(
            _seeded_index(seed, position, 15) + 1
        )
        nearby_char = F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
        both_letters = F.concat(character, nearby_char).rlike(r"[\p{Ll}\p{Lo}]{2}")
        return F.coalesce(*replacements, F.when(both_letters, nearby_char), character)

    return F.array_join(F.transform(F.split(text, ""), substitute), "")


def _randomize_ipv4(address: Column, seed: Column, keep_widths: bool) -> Column:
    def randomize_octet(octet: Column, position: Column) -> Column:
        if not keep_widths:
            return 1 + _seeded_index(seed, position, 223)
        lower_bound, upper_bound = (
            F.lit([1, 10, 100, 224])[F.length(octet) + offset] for offset in (-1, 0)
        )
        return lower_bound + _seeded_index(seed, position, upper_bound - lower_bound)

    return F.array_join(
        F.transform(F.split(address, r"\."), randomize_octet).cast("array<string>"), "."
    )


def _match_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format the surrogate to match the mention's digit separators or letter case."""

    def match_case(character: Column, position: Column) -> Column:
        is_upper = F.substring(mention, position + 1, 1).rlike(
            r"\p{Lu}"
        ) | ~mention.rlike(r"\p{Ll}")
        return F.when(is_upper, F.upper(character)).otherwise(character)

    digits = F.split(F.right(surrogate, F.length(entities.extract_digits(mention))), "")
    formatted_number = _interleave(F.split(mention, r"\d"), digits)
    formatted_text = F.array_join(F.transform(F.split(surrogate, ""), match_case), "")
    return F.when(kind.isin(*entities.DIGIT_KINDS), formatted_number).otherwise(
        formatted_text
    )


def _interleave(segments: Column, replacements: Column) -> Column:
    """Concatenate alternating elements of the two arrays into a string, starting with `segments`."""
    return F.concat_ws(
        "",
        F.zip_with(
            segments, replacements, lambda left, right: F.concat_ws("", left, right)
        ),
    )
