"""Document quality learned from preferences between pairs of documents.

A Bradley-Terry model gives each document a score so that the better one of a
pair wins with probability ``sigmoid(difference of scores)``.  Fitting it is a
logistic regression without intercept on the differences of the features.
The score at which documents are accepted is a quantile of the scores of the
labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweather.sources.tables import read_table

#: Scores at or above this accept a document.
ACCEPTED = 0.3
#: Labelled documents that the weights are fitted to: those with the lowest hashes of their ids.
MOST_LABELLED = 20_000
#: Partners drawn from the other class for each labelled document.
PARTNERS = 4
#: Pairs are drawn within this many random slices, so that no slice grows large.
SLICE_ROWS = 50


def features(text: Column) -> Column:
    """What a text looks like, as an array of numbers between 0 and about 1."""
    whole = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(whole), F.lit(1)).cast("double")
    words = F.greatest(F.regexp_count(whole, F.lit(r"[\x20\x09-\x0D]+")) + 1, F.lit(1)).cast("double")
    lines = F.split(whole, "\n")
    share = lambda pattern: F.regexp_count(whole, F.lit(pattern)) / words
    distinct = F.split(F.lower(whole), r"[\x20\x09-\x0D]+")
    return F.array(
        F.least(share(r"[#*$%&|<>]"), F.lit(1.0)), F.least(share("!"), F.lit(1.0)), F.least(share(r"[{}\[\]=_/\\~^]"), F.lit(1.0)),
        F.regexp_count(whole, F.lit(r"\p{Lu}")) / size, F.least(share(r"[0-9]+"), F.lit(1.0)),
        F.least(share(r"[.,;:?]"), F.lit(1.0)), F.least(size / words / 20, F.lit(2.0)),
        1 - F.size(F.array_distinct(lines)) / F.size(lines),
        F.size(F.array_distinct(distinct)) / F.size(distinct), F.log1p(words) / 10,
        F.when(words < 50, 1.0).otherwise(0.0), F.when(words < 15, 1.0).otherwise(0.0))


@dataclass
class QualityModel:
    """Weights of the features, and the raw score that just accepts a document."""

    weights: list[float]
    threshold: float

    def score(self, x: Column) -> Column:
        """Chance-like score of a feature array; ``ACCEPTED`` exactly at the threshold."""
        raw = sum((x[i] * w for i, w in enumerate(self.weights)), F.lit(0.0))
        return 1 / (1 + F.exp(-(raw - self.threshold)) * ((1 - ACCEPTED) / ACCEPTED))


#: Accepts every text.
NEUTRAL = QualityModel([], -1.0)


def preference_pairs(labelled: DataFrame, *, seed: int = 7) -> DataFrame:
    """Feature differences between documents of label 1 and of label 0, in both orders.

    Each document meets up to ``PARTNERS`` of the other class within its
    random slice, so the number of pairs grows with the documents.
    """
    slices = max(1, labelled.count() // SLICE_ROWS)
    dealt = labelled.withColumn("slice", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(slices)))
    numbered = dealt.selectExpr("slice", "label", "x", "row_number() OVER (PARTITION BY slice, label ORDER BY id) - 1 AS n",
                                "count(*) OVER (PARTITION BY slice, label) AS own")
    good, bad = numbered.where("label = 1"), numbered.where("label = 0")
    sizes = bad.groupBy("slice").agg(F.max("own").alias("others"))
    offers = good.join(sizes, "slice").select(
        "slice", F.col("x").alias("better"), F.explode(F.sequence(F.lit(0), F.lit(PARTNERS - 1))).alias("k"), "n", "others"
    ).withColumn("n", F.expr("(n + k) % others"))
    pairs = offers.join(bad.select("slice", "n", F.col("x").alias("worse")), ["slice", "n"])
    difference = F.zip_with("better", "worse", lambda a, b: a - b)
    return pairs.select(F.explode(F.array(
        F.struct(difference.alias("x"), F.lit(1.0).alias("label")),
        F.struct(F.transform(difference, lambda d: -d).alias("x"), F.lit(0.0).alias("label")))).alias("p")).select("p.*")


def quantile(scores: DataFrame, share: float) -> float:
    """Exact quantile of the column ``raw``.

    An estimate gives bounds around it, so that only the few scores between
    them have to be put in order in one place.
    """
    n = scores.count()
    margin = 0.001 + 2 / n
    near = [max(0.0, share - margin), min(1.0, share + margin)]
    low, high = scores.agg(F.percentile_approx("raw", near, 10_000)).first()[0]
    below, between = scores.agg(F.count_if(F.col("raw") < low), F.count_if(F.col("raw").between(low, high))).first()
    place = (share * (n - 1) - below) / max(1, between - 1)
    return scores.where(F.col("raw").between(low, high)).agg(F.percentile("raw", F.lit(min(1.0, max(0.0, place))))).first()[0]


def fit_quality(labelled: DataFrame, *, text: str = "text", id: str = "doc_id", label: str = "quality",
                known: str | None = None, most: int = MOST_LABELLED) -> QualityModel:
    """Learn scores from labelled documents (1 is better than 0).

    The weights come from at most about ``most`` rows, drawn by the hash of
    their id; the score that accepts a document comes from all rows.
    ``known`` names a column that has the features already, in place of the
    text.  Rows without a label are skipped and repeated rows count each.  Without
    documents of both labels there is nothing to compare, so all texts get the
    same score, which accepts them.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(
        F.col(id).cast("string").alias("id"), F.col(label).cast("int").alias("label"),
        F.xxhash64(F.col(id), F.lit(1)).alias("draw"), (F.col(known) if known else features(F.col(text))).alias("x")).persist()
    step = max(1, -(-rows.count() // most))
    sample = rows.where(F.pmod("draw", F.lit(step)) == 0).drop("draw")
    if sample.select("label").distinct().count() < 2:
        rows.unpersist()
        return NEUTRAL
    pairs = preference_pairs(sample).select(array_to_vector("x").alias("features"), "label").coalesce(8)
    fit = LogisticRegression(fitIntercept=False, regParam=1e-4, maxIter=60, standardization=True).fit(pairs)
    model = QualityModel([float(w) for w in fit.coefficients], 0.0)
    raw = sum((F.col("x")[i] * w for i, w in enumerate(model.weights)), F.lit(0.0))
    # between the share of label 0 among the lowest scores and the next quantile above it
    bad = rows.agg(F.avg(F.lit(1.0) - F.col("label"))).first()[0]
    scores = rows.select(raw.alias("raw"))
    model.threshold = (quantile(scores, bad * 0.99) + quantile(scores, min(1.0, bad * 1.01))) / 2
    rows.unpersist()
    return model


def with_quality(docs: DataFrame, model: QualityModel, *, text: str = "text", column: str = "quality_score") -> DataFrame:
    """Add each document's score from 0 to 1; null and empty texts are scored as empty ones."""
    return docs.withColumn("__features", features(F.col(text))).withColumn(
        column, model.score(F.col("__features"))).drop("__features")


def without_poor_documents(docs: DataFrame, model: QualityModel, *, text: str = "text") -> DataFrame:
    """The documents that the model accepts, with their columns as they are.

    A filter on the score itself would be merged with its expression and then
    search each text anew for every feature; exploding the score keeps them
    apart, so that features share what they have in common.
    """
    scored = with_quality(docs, model, text=text, column="__quality")
    return scored.withColumn("__kept", F.explode(F.array("__quality"))).where(
        F.col("__kept") >= ACCEPTED).drop("__quality", "__kept")


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of the labelled documents but for the held-out fifth; the join moves no texts."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality").where(~held_out(F.col("doc_id")))
    return read_table(spark, data_dir, "documents").select("doc_id", features(F.col("text")).alias("features")).join(labels, "doc_id")


def held_out(id: Column) -> Column:
    """Whether a document is kept from every fit, to measure accuracy on."""
    return F.crc32(id.cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    model = fit_quality(training_rows(spark, data_dir), known="features")
    docs = with_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"), model, column="score")
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                       (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
