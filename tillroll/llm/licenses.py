"""Detect the license of each file in a directory tree using only DataFrame functions.

Snippets containing legal keywords (headers, footers or entire license files) are matched against
templates by the cosine similarity of their sparse TF-IDF vectors. A file without its own notice
inherits from the license file in the nearest ancestor directory. Templates without legal keywords,
such as "GPL-3.0", are located by their marker words.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import corpus
from tillroll.llm.corpus import ROW_KEY_COLUMNS
from tillroll.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from tillroll.sources.tables import create_small_table

LEGAL_KEYWORD_PATTERN = (
    r"(?i)(?=[cdflprw])(?:licen[sc]|copyright|rights|permission|redistribut|warrant"
    r"|public domain|free software|creative commons|released under|distributed under)"
)
LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)([-_][^/.]*)?(\.(txt|md|rst|lesser))?$"
)
LINES_AFTER_KEYWORD = 3
UNKNOWN_LICENSE = "NOASSERTION"

# Each snippet is matched whole, and also split on blank comment lines, newlines and sentence ends.
SEPARATORS = (r"\f", r"\n[^\p{L}\p{N}\n]*\n", r"\n", r"(?<=\p{L}{2}|\d)[.;]\s")


def scan_licenses(
    files: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    min_cosine: float = 0.6,
) -> DataFrame:
    """Add `license`, `cosine`, `origin` (own, inherited or none) and `license_path` columns.

    `files` must have `doc_id`, `path` and `text`. If a file has several notices, or a directory has
    several license files, the one matching the most template text is used. Ties are broken by
    license and path, ascending. A license file that matches no template propagates NOASSERTION.

    Null and empty texts have no notice, and a null path inherits nothing. Duplicate rows and rows
    with null or duplicate ids are each resolved from their own text and path.
    """
    notices = corpus.materialize(_find_candidate_notices(files, templates, min_cosine))
    matches = _match_best_templates(
        notices.select("digest", "text"), templates, min_cosine
    )
    file_matches = notices.select(*ROW_KEY_COLUMNS, "digest").join(
        corpus.materialize(matches), "digest"
    )
    file_matches = corpus.materialize(
        file_matches.groupBy(*ROW_KEY_COLUMNS).agg(F.min("match").alias("own"))
    )

    paths = corpus.materialize(files.select(*corpus.row_keys(), "path").distinct())
    unknown_match = F.expr(
        f"struct(0D AS doubt, '{UNKNOWN_LICENSE}' AS license, 0D AS cosine)"
    )
    declared_license = F.struct(F.coalesce("own", unknown_match).alias("match"), "path")
    directory_licenses = (
        paths.filter(F.col("path").rlike(LICENSE_FILE_PATTERN))
        .join(file_matches, ROW_KEY_COLUMNS, "left")
        .groupBy(_directory_parts("path").alias("ancestor"))
        .agg(F.min(declared_license).alias("declared"))
    )
    inherited = _resolve_inherited_licenses(
        paths.select(_directory_parts("path").alias("directory")), directory_licenses
    )

    file_licenses = (
        paths.join(file_matches, ROW_KEY_COLUMNS, "left")
        .withColumn("directory", _directory_parts("path"))
        .join(corpus.materialize(inherited), "directory", "left")
        .select(
            *ROW_KEY_COLUMNS, F.xxhash64("path").alias("path_key"), "own", "declared"
        )
    )
    has_own_license = F.isnotnull("own")
    match = F.coalesce("own", "declared.match")
    return corpus.unnest_docs(
        corpus.join_on_row_keys(files, file_licenses, path_key=F.xxhash64("path")),
        license=match["license"],
        cosine=match["cosine"],
        origin=F.when(has_own_license, "own")
        .when(F.isnotnull("declared"), "inherited")
        .otherwise("none"),
        license_path=F.when(has_own_license, F.col("doc.path")).otherwise(
            F.col("declared.path")
        ),
    )


def _find_candidate_notices(
    files: DataFrame, templates: Sequence[LicenseTemplate], min_cosine: float
) -> DataFrame:
    """Return row keys, `text` and `digest` for each candidate license notice and its segments."""
    notices = _extract_snippets(files, LEGAL_KEYWORD_PATTERN)
    if without_keywords := [
        template
        for template in templates
        if not re.search(LEGAL_KEYWORD_PATTERN, template.text)
    ]:
        marker_snippets = _extract_snippets(
            files, _marker_pattern(without_keywords)
        ).withColumn("words", _tokenize("text"))
        notices = notices.union(
            marker_snippets.filter(
                _may_match(without_keywords, templates, min_cosine)
            ).drop("words")
        )
    return notices.withColumn("digest", F.md5("text"))


def _marker_pattern(templates: Sequence[LicenseTemplate]) -> str:
    """Build a regex matching each template's marker, or any of its words if it has no marker."""
    marker_text = " ".join(
        template.marker or template.text for template in templates
    ).lower()
    words, numbers = (
        sorted(set(re.findall(pattern, marker_text)))
        for pattern in (r"[^\W\d_]+", r"\d+")
    )
    initials = "".join(sorted({word[0] for word in words}))
    word_patterns = (
        [rf"(?=[{initials}])(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"]
        if words
        else []
    )
    return ("(?i)" if marker_text.isascii() else "(?iu)") + "|".join(
        word_patterns + numbers
    )


def _may_match(
    targets: Sequence[LicenseTemplate],
    templates: Sequence[LicenseTemplate],
    min_cosine: float,
) -> Column:
    """Build a prefilter from an upper bound on cosine similarity to the `targets` templates.

    It is false only if so many `words` are out of vocabulary (in no template) that no target can
    reach `min_cosine`. In units of the maximum squared IDF, each target word and its bigram add at
    most 3 to the matchable squared norm, and each out-of-vocabulary term at least 1/4 to the rest.
    """

    def build_vocabulary(subset: Sequence[LicenseTemplate]) -> Column:
        return F.array_distinct(
            _tokenize(F.lit(" ".join(template.text for template in subset)))
        )

    num_target_words = F.size(
        F.filter(
            "words", lambda word: F.array_contains(build_vocabulary(targets), word)
        )
    )
    num_oov_terms = 2 * F.size(F.array_except("words", build_vocabulary(templates))) - 1
    return (
        1 - min_cosine**2
    ) * 3 * num_target_words >= min_cosine**2 * num_oov_terms / 4


def _extract_snippets(files: DataFrame, pattern: str) -> DataFrame:
    """Return row keys and `text` for each snippet and snippet segment that matches `pattern`."""

    def mask_unrelated_line(line: Column, index: Column) -> Column:
        nearby_matches = (
            F.get("legal", index - offset) for offset in range(LINES_AFTER_KEYWORD + 1)
        )
        return F.when(F.greatest(*nearby_matches), line).otherwise("\f")

    snippets = F.array_join(F.transform("lines", mask_unrelated_line), "\n")
    segments = F.concat(
        *(F.split("stretches", rf"\f|{separator}") for separator in SEPARATORS)
    )
    matching_segments = F.filter(segments, lambda segment: segment.rlike(pattern))
    return (
        corpus.select_keyed_texts(files)
        .filter(F.col("text").rlike(pattern))
        .withColumn("lines", F.split("text", r"\R"))
        .withColumn("legal", F.transform("lines", lambda line: line.rlike(pattern)))
        .withColumn("stretches", snippets)
        .select(
            *ROW_KEY_COLUMNS,
            F.explode(F.array_distinct(matching_segments)).alias("text"),
        )
    )


def _tokenize(text: str | Column) -> Column:
    """Split text into lowercase words and version numbers, normalizing "licence" to "license"."""
    normalized = F.regexp_replace(F.lower(text), "licenc", "licens")
    cleaned = F.regexp_replace(normalized, r"\.0\b", "")
    return F.regexp_extract_all(cleaned, F.lit(r"\p{L}+|\d+(?:\.\d+)?"), 0)


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the log-scaled `frequency` of each `term` (unigram or bigram) in `words`."""
    bigrams = F.expr(
        "transform(words, (word, place) -> word || ' ' || get(words, place + 1))"
    )
    terms = texts.select(*keys, F.explode(F.concat("words", bigrams)).alias("term"))
    grouped = terms.filter("term IS NOT NULL").groupBy(*keys, "term")
    return grouped.agg((1 + F.log(F.count("*"))).alias("frequency"))


def _template_weights(
    notices: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return one row per template and term with `idf`, TF-IDF `weight` and the template's `norm`."""
    rows = ((template_id, *template) for template_id, template in enumerate(templates))
    schema = "template int, license string, marker string, text string"
    templates_df = create_small_table(notices.sparkSession, rows, schema).coalesce(1)
    templates_df = templates_df.withColumn("words", _tokenize("text"))
    doc_frequency = F.count("*").over(Window.partitionBy("term"))
    return corpus.materialize(
        _term_frequencies(templates_df, "template", "license", "marker")
        .withColumn("idf", F.log((len(templates) + 1) / doc_frequency))
        .withColumn("weight", F.col("frequency") * F.col("idf"))
        .withColumn(
            "norm", F.expr("sqrt(sum(weight * weight) OVER (PARTITION BY template))")
        )
    )


def _match_best_templates(
    notices: DataFrame, templates: Sequence[LicenseTemplate], min_cosine: float
) -> DataFrame:
    """Return each distinct notice's best `match`, if any. Lower `doubt` means more text matched.

    IDF is computed over the templates to emphasize terms that distinguish licenses. An
    out-of-vocabulary term gets half the IDF of a term found in a single template, and contributes
    only to the norm of the notice's vector.
    """
    weights = _template_weights(notices, templates)
    markers = F.lit(sorted({"", *(template.marker for template in templates)}))
    distinct_notices = notices.dropDuplicates(["digest"]).withColumn(
        "words", _tokenize("text")
    )
    matched_markers = F.array_intersect(markers, F.array_append("words", ""))
    idf = F.coalesce("idf", F.log(F.lit(len(templates) + 1)) / 2)
    terms = (
        _term_frequencies(
            distinct_notices.withColumn("markers", matched_markers), "digest", "markers"
        )
        .join(F.broadcast(weights.select("term", "idf").distinct()), "term", "left")
        .select("digest", "markers", "term", (F.col("frequency") * idf).alias("value"))
        .withColumn(
            "length", F.expr("sqrt(sum(value * value) OVER (PARTITION BY digest))")
        )
    )
    best_matches = (
        terms.join(F.broadcast(weights), "term")
        .filter("array_contains(markers, marker)")
        .groupBy("digest", "template", "license", "norm")
        .agg(
            F.expr("round(sum(value * weight / length) / norm, 9) AS cosine"),
            F.expr("round(-sum(least(value, weight) * weight), 6) AS doubt"),
        )
        .filter(F.col("cosine") >= min_cosine)
        .groupBy("digest")
        .agg(F.expr("min(struct(-cosine, license, cosine, doubt)) AS best"))
    )
    return best_matches.selectExpr(
        "digest", "struct(best.doubt, best.license, best.cosine) AS match"
    )


def _directory_parts(path_column: str) -> Column:
    """Return the directory components of a file path as an array."""
    parts = F.split(F.regexp_replace(path_column, "(^|/)[^/]*$", ""), "/")
    return F.array_remove(F.array_remove(parts, ""), ".")


def _resolve_inherited_licenses(
    directories: DataFrame, directory_licenses: DataFrame
) -> DataFrame:
    """Return the license `declared` in each `directory`, falling back to its nearest `ancestor`."""
    directory_depths = (
        directories.filter("directory IS NOT NULL")
        .distinct()
        .selectExpr("directory", "explode(sequence(0, size(directory))) AS depth")
    )
    return (
        directory_depths.withColumn("ancestor", F.slice("directory", 1, "depth"))
        .join(corpus.materialize(directory_licenses), "ancestor")
        .groupBy("directory")
        .agg(F.max_by("declared", "depth").alias("declared"))
    )
