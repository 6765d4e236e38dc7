"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import re

import tokenizers
from pyspark.sql import functions as F

from tillscope.workspace import create_inline_table

DOCUMENTS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row_key key spans start end kind value owner node root bucket shard slot size row draw pos "
    "col features score keep ids length offset part segment term license a.b"
).split()


def documents(spark, *rows, partitions=2):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return create_inline_table(spark, DOCUMENTS, full_rows).coalesce(partitions)


def with_conflicting_columns(df):
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def generate_text(seed, num_words):
    """Generate sentences of synthetic words. Different seeds share no word 5-grams."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren sa tu vel dor ni pa é".split()

    def random_word():
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "in", "to", "a"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    return " ".join(
        random_word() + rng.choices(["", ",", "."], [20, 1, 2])[0]
        for _ in range(num_words)
    )


def make_edge_case_rows():
    """Return rows with nulls in each field, empty and long texts, and duplicate texts, ids and rows."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, generate_text(4, 30), None, None),
        (5, generate_text(5, 40)),
        (5, generate_text(5, 40)),
        (6, generate_text(5, 40)),
        (7, generate_text(7, 20)),
        (7, generate_text(70, 25)),
        (None, generate_text(8, 20)),
        (-9, generate_text(9, 30_000)),
        (2**62, "🙂 <|endoftext|> 中文 İ é\x00"),
    ]


def extract_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def load_reference_tokenizer(filename):
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], filename)
    )


def get_reference_token_ids(filename, texts):
    """Return each text's token ids, encoded directly with the ``tokenizers`` library."""
    texts = [text or "" for text in texts]
    encodings = load_reference_tokenizer(filename).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def in_order(rows):
    """Sort tuples with nulls last, matching ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
