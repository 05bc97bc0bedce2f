"""Find licence notices in documents and tell which licence they name.

A notice is a line, or a passage of neighbouring lines, that has most of the
words and word pairs of a known notice, header or licence text.  Each known text
has more than the rest in its longest word pairs, so whatever has most of it has
one of those pairs: only lines around them need a closer look.  A passage counts
where none of its lines is a notice of the same family by itself.

A multinomial logistic regression over hashed words and word pairs then has to
give the notice the same licence family, and has to find that more probable than
no licence at all.  It learns from the known texts and from every line and
passage of the documents that has a telling pair but belongs to no notice: these
are what a notice could be taken for.  Equal ones are learned from once, with
their number as weight, and together they weigh as much as the known texts.

Defined results for odd rows: documents without text have no notices; a missing
``doc_id`` comes back missing; repeated rows give their notices as often as they
occur; an empty table gives an empty result.  Columns other than ``doc_id`` and
``text`` are ignored.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.llm.license_texts import NOTICES

NONE = "none"
FEATURES = 1 << 14
#: Share of a notice's words and word pairs that a paragraph has to have.
CONFIRMING_SHARE = 0.7
#: Distinct paragraphs that one task learns from.
TASK_PARAGRAPHS = 1 << 17
#: Lines with letters from one telling word pair to the next in a passage.
GAP = 3


def telling_pairs(notice: str) -> set[str]:
    """The notice's longest word pairs, so many that too few of its words and pairs are left to confirm it without them."""
    words = re.findall("[a-z]+", notice.lower())
    pairs = {f"{a} {b}" for a, b in zip(words, words[1:])}
    return set(sorted(pairs, key=lambda pair: (-len(pair), pair))[:int((1 - CONFIRMING_SHARE) * len(pairs | set(words))) + 1])


def pattern_of(pairs: set[str]) -> str:
    """A pattern that finds any of the pairs in text in lower case; common beginnings are told apart letter by letter."""
    def tree(ends: list[str]) -> str:
        if "" in ends:
            return r"(?!\p{L})" if len(ends) == 1 else rf"(?:(?!\p{{L}})|{tree([end for end in ends if end])})"
        branches = [(r"\P{L}+" if first == " " else first) + tree([end[1:] for end in ends if end[0] == first]) for first in sorted({end[0] for end in ends})]
        return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"
    return r"(?<!\p{L})" + tree(sorted(pairs))


TELLING = {family: pattern_of(set().union(*map(telling_pairs, notices))) for family, notices in NOTICES.items()}
ANY_TELLING = pattern_of({pair for notices in NOTICES.values() for notice in notices for pair in telling_pairs(notice)})


def grams(paragraph: Column) -> Column:
    """The paragraph's words in lower case without version numbers, and its pairs of neighbouring words."""
    word = F.regexp_extract_all(F.lower(paragraph), F.lit(r"(\p{L}+)"), 1)
    pairs = F.zip_with(word, F.slice(word, 2, F.greatest(F.size(word), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(word, pairs)


def _notices(spark) -> DataFrame:
    return spark.createDataFrame([(family, notice) for family, all_of in NOTICES.items() for notice in all_of], "family string, paragraph string")


def _candidates(documents: DataFrame) -> DataFrame:
    """(row, doc_id, told, passage, paragraph_no, alone, paragraph): lines with telling pairs of the family ``told``, and the passages that they form."""
    lines = F.filter(F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("no"), line.alias("line"))), lambda x: x["line"].rlike(r"\p{L}"))
    rows = documents.where(F.lower("text").rlike(ANY_TELLING)).select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), lines.alias("lines"))
    # A pair may begin on one line and end on the next.
    following = lambda i: F.regexp_extract(F.coalesce(F.get("lines", i + 1)["line"], F.lit("")), r"^\P{L}*\p{L}+", 0)
    joined = F.transform("lines", lambda x, i: F.struct(i.alias("at"), F.lower(F.concat_ws("\n", x["line"], following(i))).alias("line")))
    hits = lambda pattern: F.transform(F.filter("joined", lambda x: x["line"].rlike(pattern)), lambda x: x["at"])
    told = rows.withColumn("joined", F.filter(joined, lambda x: x["line"].rlike(ANY_TELLING))).withColumn("family", F.explode(F.array(*(
        F.struct(F.lit(family).alias("told"), hits(pattern).alias("hits")) for family, pattern in TELLING.items()))))
    told = told.select("row", "doc_id", "lines", "family.told", "family.hits").where(F.size("hits") > 0)
    first = F.filter("hits", lambda at, k: (k == 0) | (at - F.get("hits", k - 1) > GAP))
    last = F.filter("hits", lambda at, k: (k == F.size("hits") - 1) | (F.get("hits", k + 1) - at > GAP))
    passages = told.withColumn("span", F.explode(F.arrays_zip(first.alias("first"), last.alias("last"))))
    inside = F.filter("hits", lambda at: at.between(F.col("span.first"), F.col("span.last")))
    alone = F.transform(inside, lambda at: F.struct(at.alias("first"), at.alias("last"), F.lit(True).alias("alone")))
    whole = F.when(F.col("span.first") < F.col("span.last"), F.array(F.struct("span.first", "span.last", F.lit(False).alias("alone")))).otherwise(F.array().cast("array<struct<first:int,last:int,alone:boolean>>"))
    units = passages.select("row", "doc_id", "lines", "told", F.col("span.first").alias("passage"), F.explode(F.concat(alone, whole)).alias("unit"))
    own = F.slice("lines", F.col("unit.first") + 1, F.col("unit.last") - F.col("unit.first") + 1)
    return units.select("row", "doc_id", "told", "passage", F.get(own, F.lit(0))["no"].alias("paragraph_no"), "unit.alone", F.array_join(F.transform(own, lambda x: x["line"]), "\n").alias("paragraph"))


def _with_share(candidates: DataFrame) -> DataFrame:
    """Add ``grams`` and ``notice_share``: how much of a known notice of the family ``told`` the paragraph has, at most."""
    wording = F.broadcast(_notices(candidates.sparkSession).groupBy(F.col("family").alias("told")).agg(F.collect_list(grams(F.col("paragraph"))).alias("notices")))
    share = F.array_max(F.transform("notices", lambda notice: F.size(F.array_intersect(notice, F.col("grams"))) / F.size(F.array_distinct(notice))))
    return candidates.withColumn("grams", grams(F.col("paragraph"))).join(wording, "told").withColumn("notice_share", share).drop("notices")


def other_paragraphs(candidates: DataFrame) -> DataFrame:
    """(paragraph, n): the distinct candidates that are neither a notice nor a part of one anywhere, and how many there are of each."""
    passage_share = F.max("notice_share").over(Window.partitionBy("row", "told", "passage"))
    each = candidates.select("paragraph", passage_share.alias("share")).groupBy("paragraph").agg(F.max("share").alias("share"), F.count("*").alias("n"))
    return each.where(F.col("share") < CONFIRMING_SHARE).select("paragraph", "n")


def find_licenses(documents: DataFrame) -> DataFrame:
    """(doc_id, paragraph_no, family, probability, notice_share, paragraph): each licence notice in each document, and the number of its first line."""
    candidates, notices = _with_share(_candidates(documents)), _notices(documents.sparkSession)
    families = [NONE, *sorted(NOTICES)]
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    label = F.array_position(F.lit(families), F.col("family")) - 1
    other = other_paragraphs(candidates).persist()
    distinct, total = other.agg(F.count("*"), F.sum("n")).first()
    known = sum(map(len, NOTICES.values()))
    examples = notices.withColumn("weight", F.lit(1.0)).unionByName(
        other.select(F.lit(NONE).alias("family"), "paragraph", (F.col("n") * F.lit(known / (total or 1))).alias("weight")))
    examples = hashing.transform(examples.select(label.cast("double").alias("label"), "weight", grams(F.col("paragraph")).alias("grams")))
    examples = examples.select("label", "weight", "features").repartition(2 + distinct // TASK_PARAGRAPHS).persist()
    model = LogisticRegression(family="multinomial", weightCol="weight", regParam=1e-3, maxIter=30).fit(examples)
    examples.unpersist()
    other.unpersist()

    confirmed = model.transform(hashing.transform(candidates.where(F.col("notice_share") >= CONFIRMING_SHARE)))
    found = confirmed.withColumn("family", F.element_at(F.lit(families), F.col("prediction").cast("int") + 1)).where(F.col("family") == F.col("told"))
    lines_found = F.max("alone").over(Window.partitionBy("row", "told", "passage"))
    return found.withColumn("lines_found", lines_found).where(F.col("alone") | ~F.col("lines_found")).select(
        "doc_id", "paragraph_no", "family", F.array_max(vector_to_array("probability")).alias("probability"), "notice_share", "paragraph")
