"""Detect and remove documents contaminated with benchmark text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.llm.frames import doc_id, exclude_keys
from tillscope.llm.phrase_index import PhraseIndex

WINDOW_WORDS = 10
SLOP_WORDS = 2


def compute_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = SLOP_WORDS,
) -> DataFrame:
    """Compute each indexed document's word n-gram overlap with the benchmark items.

    ``n_hit`` counts how many of the document's ``n_words`` are covered by exact matches; any such
    match marks it ``contaminated``. ``n_items`` counts the items with an exact match, and
    ``item_ids`` lists them, sorted as strings. ``n_near_items`` counts additional items that match
    only with up to ``slop`` inserted words, which are worth reviewing. See ``PhraseIndex`` for how
    irregular rows are handled. An empty benchmark flags no documents.
    """
    is_exact = F.col("exact")
    item_id = F.col("item_id")
    hits = (
        index.search(benchmark, window, slop)
        .groupBy("segment", "ordinal")
        .agg(
            _count_covered_words(
                F.collect_set(F.when(is_exact, F.struct("start", "end")))
            ).alias("n_hit"),
            F.sort_array(F.collect_set(F.when(is_exact, item_id))).alias("item_ids"),
            F.size(F.collect_set(item_id)).alias("n_found"),
        )
    )
    item_ids = F.coalesce("item_ids", F.array())
    n_hit = F.coalesce("n_hit", F.lit(0))
    n_items = F.size(item_ids).cast("bigint")
    return (
        index.documents()
        .join(hits, ["segment", "ordinal"], "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            n_items.alias("n_items"),
            item_ids.alias("item_ids"),
            (n_hit > 0).alias("contaminated"),
            (F.coalesce("n_found", F.lit(0)) - n_items).alias("n_near_items"),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    index: PhraseIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Drop documents in which ``index`` finds a benchmark n-gram, preserving all columns.

    Rows with the same id are kept or dropped together, as are all rows with a null id.
    """
    contaminated_ids = index.search(benchmark, window).select(F.struct("doc_id"))
    return exclude_keys(documents, F.struct(doc_id()), contaminated_ids)


def _count_covered_words(spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        word_count = acc["words"] + end - F.greatest(acc["end"], span["start"])
        return F.struct(word_count.alias("words"), end.alias("end"))

    zero = F.lit(0).cast("bigint")
    initial = F.struct(zero.alias("words"), zero.alias("end"))
    return F.aggregate(F.sort_array(spans), initial, merge_span)["words"]
