"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tests.support.frames import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id bigint, text string"

_SYLLABLES = "ba ko li mu ne ra so ti vu we zo pha gri stu dre".split()
# Column names that the operators use internally, plus one that requires quoting.
_CONFLICTING_COLUMNS = (
    "doc size SIZE_CLASS origin draw copies target kept n_words judgement identity task fingerprint"
    " leaks place row_number shard slot score label log_ratio statistics lang_pred matches row_id"
    " tokens count _salt a.b"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, word_count: int, syllables=_SYLLABLES) -> str:
    """Generate synthetic text with eight words per sentence and three sentences per line."""
    rng = random.Random(seed)
    tokens = (
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(word_count)
    )
    seps = (
        ".\n" if n % 24 == 0 else ". " if n % 8 == 0 else " "
        for n in range(1, word_count + 1)
    )
    return "".join(token + sep for token, sep in zip(tokens, seps)).rstrip(".\n ") + "."


def documents(spark, rows):
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def documents_from_texts(spark, texts):
    return documents(
        spark, [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    )


def with_conflicting_columns(docs_df):
    unhashable_col = F.create_map(F.lit(1), F.lit("one"))
    return docs_df.select("*", *map(unhashable_col.alias, _CONFLICTING_COLUMNS))


EDGE_CASE_ROWS = [
    (1, generate_text(1, 40), "en", "web", 1),
    (1, generate_text(1, 40), "en", "web", 1),
    (1, generate_text(2, 40), "en", "web", 1),
    (2, generate_text(1, 40), "de", "news", 1),
    (None, generate_text(3, 40), "en", "web", None),
    (None, generate_text(3, 40), "en", "web", None),
    (None, generate_text(4, 40), None, None, None),
    (3, generate_text(4, 40), "de", None, 1),
    (4, None, "en", "web", None),
    (5, "", "en", "", 0),
    (6, " \t\r\n\x0b\x0c", "en", "blank", 6),
    (7, "😀 Ünïcode İ\x00 ǅ 日本語。\r\n" + generate_text(5, 30), "de", "news", 1),
    (8, generate_text(6, 60_000), "en", "books", 1),
    (9, "x" * 300_000, "en", "books", 1),
    (-(2**63), "one", "en", "web", 3),
    (None, None, None, None, None),
]
