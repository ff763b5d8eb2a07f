"""Test documents for the corpus pipeline. All texts are synthetic, and the malformed ones are intentional."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "  Two\tWORDS \r\n",
    "a\x0bb\x0cc\x1cd\x00e",
    "no break   and wide 　 spaces\u0085 here  ",
    "it's they'LL 'd ' s don 't",
    "Grüße, ÉTÉ 日本語のテキスト 🙂🙂 �",
    "<|endoftext|> is only text",
    "trailing   \n \n  spaces  ",
    "1234567890 " * 3 + "#$%&",
    "a" * 5000,
]

# Column names that the operators use for their own intermediate and output columns.
CLASHING_COLUMNS = (
    "row version salt hash key group kept score shard slot lines dropped starts found host origin finding stays node"
).split()


def generate_words(seed, count: int) -> list[str]:
    """Generate random words, so that different seeds share no word sequences."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def edit_words(words: list[str], positions, suffix="x") -> list[str]:
    return [
        f"{word}{suffix}" if i in positions else word for i, word in enumerate(words)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(spark, texts, partitions: int = 3):
    """Create a documents DataFrame from texts, which get ids from 0, or from (id, text) pairs."""
    pairs = [
        item if isinstance(item, tuple) else (i, item) for i, item in enumerate(texts)
    ]
    rows = [
        (doc_id, text, "en", "site", None if text is None else len(text))
        for doc_id, text in pairs
    ]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, partitions), SCHEMA
    )


def collect_by_id(result) -> dict:
    rows = result.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
