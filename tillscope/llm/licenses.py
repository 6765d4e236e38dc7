"""Detect each file's license from its own notice or the nearest license file up the directory tree.

Notices and license files are matched to templates by cosine similarity of sparse TF-IDF vectors
over unigrams and bigrams, which requires no shuffle. Inheritance is resolved by joining each
distinct directory's ancestors to the directories that contain license files, so a large repository
does not become a skewed join key.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.llm.frames import doc_id, text_or_empty
from tillscope.llm.license_templates import PROPRIETARY, standard_templates
from tillscope.llm.tasks import map_texts
from tillscope.workspace import materialize_as_parquet

MIN_COSINE = 0.7
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[sc]e|copying)([-_][^.]*[.0-9]*|\.lesser)?(\.(md|rst|txt))?$"
)
_LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[sc]e|copyright|rights reserved|public domain|permission|redistribut|warrant"
    r"|creative commons|\bcc[ -]by\b|\bcc0\b"
)
_PARAGRAPH_BREAK = re.compile(r"\n[^\w\n]*\n")
_SENTENCE_BREAK = re.compile(r"\n|(?<=[.!?])\s")
_TERM_PATTERN = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)?")


class TemplateMatcher:
    """Match text to license templates using an inverted index of L2-normalized TF-IDF vectors.

    Document frequency is counted per license, so boilerplate shared by all notices has a low
    weight. Out-of-vocabulary terms get the maximum IDF, which lowers the similarity score for
    notices of unknown licenses.
    """

    def __init__(
        self, templates: Sequence[tuple[str, str]], min_cosine: float = MIN_COSINE
    ):
        self._min_cosine = min_cosine
        self._licenses = [license_id for license_id, _ in templates]
        licenses_by_term = defaultdict(set)
        for license_id, text in templates:
            for term in _count_terms(text):
                licenses_by_term[term].add(license_id)
        num_licenses = len(set(self._licenses))
        self._idf = {
            term: math.log1p(num_licenses / len(ids))
            for term, ids in licenses_by_term.items()
        }
        self._unknown_idf = math.log1p(num_licenses)

        postings = defaultdict(list)
        for template_id, (_, text) in enumerate(templates):
            for term, weight in self._vector(text).items():
                postings[term].append((template_id, weight))
        self._postings = {
            term: tuple(map(np.array, zip(*rows))) for term, rows in postings.items()
        }

    def cosines(self, passage: str) -> np.ndarray:
        """Return the cosine similarity between the passage and each template."""
        scores = np.zeros(len(self._licenses))
        for term, weight in self._vector(passage).items():
            if term in self._postings:
                template_ids, template_weights = self._postings[term]
                scores[template_ids] += weight * template_weights
        return scores

    def declared(self, text: str) -> tuple[str, float] | None:
        """Return the license declared anywhere in the text and its cosine similarity, or ``None``.

        Sentences and paragraphs containing license keywords are scored individually, and the
        paragraphs are also scored as one passage. The longest matching passage determines the
        license, but any other license takes precedence over "All rights reserved".
        """
        paragraphs = [
            part
            for part in _PARAGRAPH_BREAK.split(text)
            if re.search(_LICENSE_KEYWORD_PATTERN, part)
        ]
        license_text = "\n".join(paragraphs)
        sentences = [
            part
            for part in _SENTENCE_BREAK.split(license_text)
            if re.search(_LICENSE_KEYWORD_PATTERN, part)
        ]
        matches = []
        for passage in {license_text, *paragraphs, *sentences}:
            scores = self.cosines(passage)
            license_id = self._licenses[scores.argmax()]
            score = min(1.0, float(scores.max()))
            if score >= self._min_cosine:
                matches.append(
                    (license_id != PROPRIETARY, len(passage), license_id, score)
                )
        if not matches:
            return None
        best_license = max(matches)[2]
        return max(match[2:] for match in matches if match[2] == best_license)

    def _vector(self, text: str) -> dict[str, float]:
        weights = {
            term: (1 + math.log(count)) * self._idf.get(term, self._unknown_idf)
            for term, count in _count_terms(text).items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}


def scan_licenses(
    files: DataFrame, matcher: TemplateMatcher | None = None
) -> DataFrame:
    """Detect the license of each file, given ``doc_id``, ``repository``, ``path`` and ``text``.

    Returns the first three columns plus ``license``, ``cosine`` (the similarity score), ``origin``
    and ``declared_in`` (the path of the declaring file). ``origin`` is ``notice`` for a file's own
    notice, ``license_file`` for a license file itself, or ``inherited``. All four are null if no
    license applies. A license file that matches no template is reported as ``NOASSERTION`` and
    still overrides licenses in parent directories. If a directory has several license files, the
    highest-scoring one is inherited, with ties broken by path in ascending order.

    Text is scanned in full regardless of length, and null text is treated as empty. Files with a
    null path or repository neither inherit nor propagate a license. Duplicate rows and rows with
    a null id are preserved. Other columns are ignored, and empty input returns no rows.
    """
    scanned = materialize_as_parquet(
        _with_detected_license(files, matcher or TemplateMatcher(standard_templates()))
    )
    has_own_license = F.col("license").isNotNull()

    def own_or_inherited(own_value: Column, inherited_value: Column) -> Column:
        return F.when(has_own_license, own_value).otherwise(inherited_value)

    origin = F.when(F.col("is_license_file"), "license_file").otherwise("notice")
    # Materialize so both join inputs are plain scans and Spark can split a skewed directory.
    return scanned.join(
        materialize_as_parquet(_find_inherited_licenses(scanned)),
        ["repository", "directory"],
        "left",
    ).select(
        "doc_id",
        "repository",
        "path",
        own_or_inherited(F.col("license"), F.col("above.license")).alias("license"),
        own_or_inherited(F.col("cosine"), F.col("above.cosine")).alias("cosine"),
        own_or_inherited(origin, F.when(F.col("above").isNotNull(), "inherited")).alias(
            "origin"
        ),
        own_or_inherited(F.col("path"), F.col("above.path")).alias("declared_in"),
    )


def _count_terms(text: str) -> Counter:
    tokens = _TERM_PATTERN.findall(text.lower().replace("licence", "license"))
    unigrams = [token.removesuffix(".0") for token in tokens]
    return Counter([*unigrams, *map(" ".join, pairwise(unigrams))])


def _with_detected_license(files: DataFrame, matcher: TemplateMatcher) -> DataFrame:
    def match_batch(texts: pa.Array) -> tuple[list, list]:
        licenses = [None] * len(texts)
        scores = [None] * len(texts)
        for i in pc.indices_nonzero(
            pc.match_substring_regex(texts, _LICENSE_KEYWORD_PATTERN)
        ).to_pylist():
            licenses[i], scores[i] = matcher.declared(texts[i].as_py()) or (None, None)
        return licenses, scores

    location_cols = (F.col(name).cast("string") for name in ("repository", "path"))
    matched = map_texts(
        files.select(doc_id(), *location_cols, text_or_empty()),
        match_batch,
        "license string, cosine double",
    )
    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    is_license_file = F.coalesce(
        F.try_element_at(path_parts, F.lit(-1)), F.lit("")
    ).rlike(_LICENSE_FILE_PATTERN)
    depth = F.greatest(F.size(path_parts) - 1, F.lit(0))
    return matched.withColumns(
        {
            "directory": F.array_join(F.slice(path_parts, 1, depth), "/"),
            "is_license_file": is_license_file,
            "license": F.coalesce("license", F.when(is_license_file, UNRECOGNISED)),
        }
    )


def _find_inherited_licenses(scanned: DataFrame) -> DataFrame:
    """Return the nearest license file, if any, in or above each directory as struct ``above``."""
    sort_key = F.struct(-F.coalesce("cosine", F.lit(0.0)), "path", "license")
    directory_licenses = (
        scanned.filter("is_license_file")
        .groupBy("repository", F.col("directory").alias("ancestor"))
        .agg(F.min_by(F.struct("license", "cosine", "path"), sort_key).alias("above"))
    )
    depths = F.sequence(F.lit(0), F.size(F.split("directory", "/")))
    return (
        scanned.select("repository", "directory")
        .distinct()
        .withColumn("depth", F.explode(depths))
        .withColumn("ancestor", F.expr("substring_index(directory, '/', depth)"))
        .join(materialize_as_parquet(directory_licenses), ["repository", "ancestor"])
        .groupBy("repository", "directory")
        .agg(F.max_by("above", "depth").alias("above"))
    )
