"""Benchmark decontamination: find benchmark passages in documents, small edits included.

A copy of an item may differ from it in up to 7% of its characters. Cut
into one piece more than that budget, an item has at least one untouched piece
in any such copy, so an exact search for the pieces finds every candidate;
Myers' bit-parallel edit distance then verifies it. An item of a few words could
become another phrase by an edit, so it is only found unedited and as whole words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegerType, StructField, StructType

#: Share of an item's characters that a copy may have edited.
EDITS = 0.07
#: Items with fewer words are searched for without edits, as whole words.
LEAST_WORDS = 8
#: So many items, about, are searched for at once; more are taken in turns.
ITEMS_AT_ONCE = 20_000


def normal(text: str | None) -> str:
    """Lower-case words joined by one space."""
    return " ".join((text or "").lower().split())


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """``budget`` + 1 pieces of an item, as equal as can be, each with its place."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def least_distance(pattern: str, text: str) -> int:
    """Smallest edit distance between the pattern and any substring of the text (Myers 1999)."""
    masks: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        masks[c] |= 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, here = full, 0, len(pattern)
    best = here
    for c in text:
        equal = masks.get(c, 0)
        diagonal = equal | down
        across = (((equal & up) + up) ^ up) | equal
        more, less = down | (full & ~(across | up)), up & across
        if more & top:
            here += 1
        elif less & top:
            here -= 1
            best = min(best, here)
        more, less = more << 1, less << 1
        up = full & (less | ~(diagonal | more))
        down = full & more & diagonal
    return best


def whole_words(line: str, start: int, end: int) -> bool:
    """Whether no letter or digit continues the stretch on either side."""
    return not (line[max(0, start - 1):start].isalnum() and line[start].isalnum()
                or line[end:end + 1].isalnum() and line[end - 1].isalnum())


class Finder:
    """Searches texts for a list of (id, normal text) items."""

    def __init__(self, items: list[tuple[object, str]], edits: float, least_words: int = LEAST_WORDS):
        self.items = [(i, text, int(len(text) * edits) if text.count(" ") >= least_words - 1 else -1) for i, text in items]
        places: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, text, budget) in enumerate(self.items):
            for at, piece in pieces(text, max(0, budget)):
                places[piece].append((number, at))
        self.search = ahocorasick.Automaton()
        for piece, found in places.items():
            self.search.add_word(piece, (len(piece), found))
        self.search.make_automaton()

    def __call__(self, text: str | None) -> Iterator[tuple[object, int]]:
        """(item id, edit distance) of each item that the text holds a copy of."""
        line = normal(text)
        starts: dict[int, set[int]] = defaultdict(set)     # where a copy of an item would begin
        for end, (length, found) in self.search.iter(line):
            for number, at in found:
                starts[number].add(end + 1 - length - at)
        for number, begins in starts.items():
            name, item, budget = self.items[number]
            if budget < 0:
                if any(whole_words(line, begin, begin + len(item)) for begin in begins):
                    yield name, 0
                continue
            best = 0 if item in line else budget + 1
            if best:
                reach = -1                                  # text up to here has been compared
                for begin in sorted(begins):
                    if begin + len(item) + budget > reach:
                        reach = begin + len(item) + 2 * budget
                        best = min(best, least_distance(item, line[max(0, begin - budget):reach]))
            if best <= budget:
                yield name, best


def find_passages(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text", edits: float = EDITS,
                  least_words: int = LEAST_WORDS) -> DataFrame:
    """(key, item, distance) of every document that holds a copy of an item.

    Case and white space do not count. ``distance`` is the number of edited
    characters. Items of fewer than ``least_words`` words are only found unedited
    and as whole words; those without words are left out. Items with equal ids or texts are each reported. The items are few
    beside the documents: they are sent to all tasks in parts of about
    ``ITEMS_AT_ONCE``.
    """
    spark = docs.sparkSession
    wanted = items.where(F.col(item_text).rlike(r"\S")).select(item, item_text).distinct()
    schema = StructType([docs.schema[key], items.schema[item], StructField("distance", IntegerType())])
    kind = to_arrow_type(items.schema[item].dataType)
    found = spark.createDataFrame([], schema)
    turns = -(-wanted.count() // ITEMS_AT_ONCE)
    for turn in range(turns):
        part = wanted.where(F.pmod(F.xxhash64(item, item_text), F.lit(turns)) == turn).collect()
        listed = spark.sparkContext.broadcast([(r[0], own) for r in part if (own := normal(r[1]))])

        def run(batches: Iterator[pa.RecordBatch], listed=listed) -> Iterator[pa.RecordBatch]:
            finder = Finder(listed.value, edits, least_words)
            for batch in batches:
                hits = [(row, *hit) for row, t in enumerate(batch.column(1)) for hit in finder(t.as_py())]
                rows, names, distances = zip(*hits) if hits else ((), (), ())
                yield pa.record_batch([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(names, kind),
                                       pa.array(distances, pa.int32())], names=schema.names)

        found = found.unionByName(docs.select(key, text).mapInArrow(run, schema))
    return found


def leaked_items_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (document, benchmark item) where the document holds a copy of the item."""
    return find_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                         spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
