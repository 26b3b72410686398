"""Detect each file's licenses from its text, falling back to the nearest ancestor license file.

Terms are word bigrams, so comment markers, punctuation and line breaks are ignored. A *passage* is
a region anywhere in the text with a high density of template terms. It may contain several
notices, so each template is compared with its own span of the passage, using the cosine similarity
of their sparse TF-IDF vectors.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import arrays
from tillwise.llm.execution import aggregate_text_counts, map_text_blocks
from tillwise.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tillwise.llm.texts import LETTERS_AND_DIGITS, Texts
from tillwise.operators.joins import join_dimensions
from tillwise.scratch import materialize

# Matches the names of files that declare the license for their folder.
LICENSE_FILE_PATTERN = (
    r"(?i)^(un)?(licen[cs]e|copying)(-([\w-]|\.\d)*)?(\.(txt|md|rst|lesser))?$"
)
# Maximum number of words between consecutive terms of the same passage.
MAX_GAP_WORDS = 6
# Maximum span length, as a multiple of a template's term count. The full passage is also tried.
MAX_SPAN_FACTOR = 3


class Notice(NamedTuple):
    """A span `start:end` of a passage's terms that matches a template.

    `matching` is the projection of the span's vector onto the template's, a measure of shared text.
    """

    start: int
    end: int
    template: int
    similarity: float
    matching: float


@dataclass(frozen=True)
class LicenseMatcher:
    """TF-IDF index of the templates: sorted term hashes, term weights, and each template's license
    and unit vector (a column of `vectors`)."""

    terms: np.ndarray
    weights: np.ndarray
    licenses: pa.Array
    vectors: np.ndarray
    min_similarity: float

    def detect_all(self) -> Column:
        """Return the distinct licenses declared in the `text` column, as `(license, similarity)`.

        Each notice is assigned the most similar template, with ties going to the first. Results
        are sorted by amount of matching text, so a full header ranks above a brief mention.
        "All rights reserved" always sorts last.
        """
        matcher_bc = SparkSession.active().sparkContext.broadcast(self)
        return_type = "array<struct<license: string, similarity: double>>"
        return map_text_blocks(
            lambda texts: _detect_licenses(texts, matcher_bc.value), return_type
        )

    def detect(self) -> Column:
        """Return the primary license (the first from `detect_all`), or null fields if none match."""
        no_match = F.struct(
            F.lit(None).alias("license"), F.lit(None).alias("similarity")
        )
        return F.coalesce(F.get(self.detect_all(), 0), no_match)


def fit_license_matcher(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.75,
) -> LicenseMatcher:
    """Fit TF-IDF vectors for `templates`, a sequence of `(license, text)` pairs.

    A term's weight is its IDF across `docs` times its IDF across licenses.
    """
    licenses, template_texts = zip(*templates)
    hashes, template_ids, _ = _hash_bigrams(Texts.of(pa.array(template_texts)))
    terms, term_ids = np.unique_inverse(hashes)
    counts = np.zeros((len(terms), len(templates)))
    np.add.at(counts, (term_ids, template_ids), 1)
    license_names, license_ids = np.unique_inverse(licenses)
    license_freqs = (counts @ np.eye(len(license_names))[license_ids] > 0).sum(axis=1)
    doc_counts = aggregate_text_counts(
        docs, partial(_count_document_frequencies, terms=terms), (len(terms) + 1,)
    )
    weights = _idf(doc_counts[:-1], doc_counts[-1]) * _idf(
        license_freqs, len(license_names)
    )
    vectors = _sublinear_tf(counts) * weights[:, None]
    vectors /= np.maximum(np.linalg.norm(vectors, axis=0), 1e-12)
    return LicenseMatcher(terms, weights, pa.array(licenses), vectors, min_similarity)


def scan_licenses(files: DataFrame, matcher: LicenseMatcher) -> DataFrame:
    """Return the licenses for each row of `files(doc_id, project, path, text)`, regardless of id.

    `license` and `similarity` describe the primary license in the file's own text.
    `effective_license` falls back to a license file in the same folder or the nearest ancestor
    within the project. `declared_in` is the path of the declaring file. If a folder has several
    license files, the highest similarity wins, with ties broken by path. All four columns are null
    if no license is found.

    `licenses` lists every license declared in the text. `effective_licenses` falls back to all
    those declared by that folder's license files. Both start with the primary one and may be empty.

    A null or empty text declares no license. A file without a project or path neither inherits nor
    propagates a license. Paths are split on slashes, ignoring empty segments and `.`.
    Long texts are not truncated, duplicate rows each get a result, other columns are ignored, and
    empty input returns no rows.
    """
    segments = F.array_remove(F.array_remove(F.split("path", "/"), ""), ".")
    # Hex-encode the project name so it contains no slashes and can serve as the root folder.
    rooted_segments = F.array_prepend(segments, F.hex(F.col("project").cast("string")))
    folder = F.array_join(
        F.slice(rooted_segments, 1, F.greatest(F.size(segments), F.lit(1))), "/"
    )
    detected_df = materialize(
        files.select(
            "doc_id",
            "project",
            "path",
            matcher.detect_all().alias("notices"),
            F.when(F.isnotnull("project"), folder).alias("folder"),
            F.try_element_at(segments, F.lit(-1))
            .rlike(LICENSE_FILE_PATTERN)
            .alias("is_license_file"),
        )
    ).withColumns({"found": F.get("notices", 0), "licenses": F.col("notices.license")})
    inherited = F.coalesce("folder_licenses", "licenses")
    return join_dimensions(
        detected_df,
        {"folder": materialize(_resolve_folder_licenses(detected_df))},
        "left",
    ).select(
        "doc_id",
        "project",
        "path",
        "found.*",
        F.coalesce("found.license", "nearest.license").alias("effective_license"),
        F.nvl2("found.license", "path", "nearest.path").alias("declared_in"),
        "licenses",
        F.nvl2("found.license", "licenses", inherited).alias("effective_licenses"),
    )


def _resolve_folder_licenses(detected_df: DataFrame) -> DataFrame:
    """Join each folder and its ancestors to the license files, keeping the deepest match."""
    source = F.struct(-F.col("found.similarity"), "path", "found.license")
    declared_df = (
        detected_df.filter(F.col("is_license_file") & F.isnotnull("found.license"))
        .withColumn("name", F.explode("licenses"))
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(
            F.min(source).alias("source"),
            F.sort_array(F.collect_set("name")).alias("names"),
        )
    )
    depth = F.explode(F.sequence(F.lit(1), F.size(F.split("folder", "/")))).alias(
        "depth"
    )
    folders_df = (
        detected_df.select("folder").dropna().distinct().select("folder", depth)
    )
    ancestors_df = folders_df.withColumn(
        "ancestor", F.expr("substring_index(folder, '/', depth)")
    )
    nearest = F.max_by("source", "depth").alias("nearest")
    license_names = F.array_distinct(F.array_prepend("names", F.col("nearest.license")))
    return (
        join_dimensions(ancestors_df, {"ancestor": materialize(declared_df)})
        .groupBy("folder")
        .agg(nearest, F.max_by("names", "depth").alias("names"))
        .select("folder", "nearest", license_names.alias("folder_licenses"))
    )


def _hash_bigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word bigram's hash, row index, and word position within the block."""
    words = texts.runs(LETTERS_AND_DIGITS)
    hashes = texts.lowered().hashes(words.starts, words.ends)
    rows = arrays.segment_ids(words.offsets)
    starts = np.flatnonzero(rows[1:] == rows[:-1])
    return (
        hashes[starts] * arrays.GOLDEN_GAMMA + hashes[starts + 1],
        rows[starts],
        starts,
    )


def _find_terms(
    texts: Texts, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, rows, positions = _hash_bigrams(texts)
    term_ids = pc.index_in(hashes, pa.array(terms)).fill_null(-1).to_numpy()
    matched = np.flatnonzero(term_ids >= 0)
    return term_ids[matched], rows[matched], positions[matched]


def _count_document_frequencies(
    texts: Texts, tally: np.ndarray, terms: np.ndarray
) -> None:
    """Add each term's document frequency to `tally`, whose last element is the document count."""
    term_ids, rows, _ = _find_terms(texts, terms)
    np.add.at(tally, np.unique(rows * len(terms) + term_ids) % len(terms), 1)
    tally[-1] += len(texts)


def _detect_licenses(texts: Texts, matcher: LicenseMatcher) -> pa.Array:
    term_ids, rows, positions = _find_terms(texts, matcher.terms)
    is_start = arrays.changes(rows) | (
        np.diff(positions, prepend=0) > MAX_GAP_WORDS + 2
    )
    offsets = np.append(np.flatnonzero(is_start), len(term_ids))
    cache = {}
    matches = []
    license_names = matcher.licenses.to_pylist()
    for passage_id in np.flatnonzero(
        _candidate_mask(term_ids, offsets, matcher).any(axis=1)
    ):
        span, row = (
            slice(*offsets[passage_id : passage_id + 2]),
            rows[offsets[passage_id]],
        )
        if (
            key := (term_ids[span].tobytes(), np.diff(positions[span]).tobytes())
        ) not in cache:
            cache[key] = list(_find_notices(term_ids[span], positions[span], matcher))
        matches += [
            (row, license_names[notice.template], notice) for notice in cache[key]
        ]
    licenses_by_row = [{} for _ in range(len(texts))]
    for row, name, notice in sorted(
        matches, key=lambda m: (m[1] == ALL_RIGHTS_RESERVED, -m[2].matching)
    ):
        licenses_by_row[row].setdefault(name, notice.similarity)
    struct_type = pa.struct([("license", pa.string()), ("similarity", pa.float64())])
    return pa.array(
        [list(licenses.items()) for licenses in licenses_by_row], pa.list_(struct_type)
    )


def _candidate_mask(
    term_ids: np.ndarray, offsets: np.ndarray, matcher: LicenseMatcher
) -> np.ndarray:
    """Return a passage-by-template mask of the pairs for which a span could reach `min_similarity`.

    By Cauchy-Schwarz, the cosine is at most the norm of the template's vector over the shared terms.
    """
    pair_keys = np.unique(arrays.segment_ids(offsets) * len(matcher.terms) + term_ids)
    passage_ids, term_ids = np.divmod(pair_keys, len(matcher.terms))
    squared_norms = np.add.reduceat(
        matcher.vectors[term_ids] ** 2, arrays.run_offsets(passage_ids)[:-1]
    )
    return np.sqrt(squared_norms).round(6) >= matcher.min_similarity


def _find_notices(
    terms: np.ndarray, positions: np.ndarray, matcher: LicenseMatcher
) -> Iterator[Notice]:
    """Yield the notices in a passage, searching the gaps around each match again."""
    queue = [(0, len(terms))]
    for start, end in queue:
        # Weight the cosine heavily, or a template similar to two adjacent notices would match both as one.
        ranked = sorted(
            _find_similar_spans(terms[start:end], positions[start:end], matcher),
            key=lambda notice: -notice.matching * notice.similarity**2,
        )
        if selected := sorted(_drop_overlapping(ranked, end - start)):
            selected = [
                n._replace(start=start + n.start, end=start + n.end) for n in selected
            ]
            bounds = [
                start,
                *(bound for notice in selected for bound in notice[:2]),
                end,
            ]
            queue += [(a, b) for a, b in zip(bounds[::2], bounds[1::2]) if a < b]
            yield from selected


def _find_similar_spans(
    terms: np.ndarray, positions: np.ndarray, matcher: LicenseMatcher
) -> Iterator[Notice]:
    """Yield the most similar non-overlapping spans for each template."""
    template_ids = np.flatnonzero(
        _candidate_mask(terms, np.array([0, len(terms)]), matcher)[0]
    )
    if not len(template_ids):
        return
    vectors = matcher.vectors[:, template_ids]
    candidates = [[] for _ in template_ids]
    max_span = MAX_SPAN_FACTOR * np.count_nonzero(vectors, axis=0).max()
    # Occurrences of each term before its own position, and before the start of the current span.
    prior_counts = np.zeros(len(terms), np.int64)
    prefix_counts = np.zeros(len(matcher.terms), np.int64)
    prior_counts[np.argsort(terms, kind="stable")] = arrays.expand_ranges(
        0, np.bincount(terms)
    )
    for start in range(len(terms)):
        window = slice(start, start + max_span if start else None)
        term_ids = terms[window]
        repeats = prior_counts[window] - prefix_counts[term_ids]
        old_tfidf, new_tfidf = (
            _sublinear_tf(np.array([repeats, repeats + 1])) * matcher.weights[term_ids]
        )
        projections = np.cumsum(
            (new_tfidf - old_tfidf)[:, None] * vectors[term_ids], axis=0
        ).round(9)
        cosines = (
            projections / np.sqrt(np.cumsum(new_tfidf**2 - old_tfidf**2))[:, None]
        ).round(6)
        for column in np.flatnonzero(cosines.max(axis=0) >= matcher.min_similarity):
            best = cosines[:, column].argmax(), column
            span = start, start + best[0] + 1
            candidates[column].append(
                Notice(*span, template_ids[column], cosines[best], projections[best])
            )
        prefix_counts[terms[start]] += 1
    for notices in candidates:
        # Break ties by shortest span, since longer ones include terms from an adjacent notice.
        notices.sort(key=lambda n: (-n.similarity, np.ptp(positions[n.start : n.end])))
        yield from _drop_overlapping(notices, len(terms))


def _drop_overlapping(notices: Iterable[Notice], length: int) -> Iterator[Notice]:
    """Greedily yield each notice that does not overlap a previously yielded one."""
    is_covered = np.zeros(length, bool)
    for notice in notices:
        if not is_covered[notice.start : notice.end].any():
            is_covered[notice.start : notice.end] = True
            yield notice


def _idf(doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
    return 1 + np.log((1 + num_docs) / (1 + doc_freqs))


def _sublinear_tf(counts: np.ndarray) -> np.ndarray:
    return np.log2(1 + counts)
