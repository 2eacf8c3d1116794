"""Film catalogue and quarterly macro series: tag lists, title parsing, year bins,
tag co-occurrence, calendar periods, long form and correlation matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import safe_div, strip_all
from quarry.functions import strings
from quarry.operators import arrays
from quarry.operators.aggregate import corr_matrix, to_long
from quarry.operators.binning import bin_index
from quarry.operators.matrices import block_sum
from quarry.operators.row_blocks import mean_rows, neighbour_sums, row_products
from quarry.operators.sampling import row_index
from quarry.sources.tables import read_table

NO_GENRES = "(no genres listed)"
DECADE_EDGES = [1900, 1930, 1960, 1990, 2010, 2030]
MACRO_SERIES = ["realgdp", "infl", "unemp", "cpi", "m1", "tbilrate"]


def genre_tags(genres: str = "genres"):
    """Distinct trimmed tags of a '|'-separated list, without empty and placeholder tags."""
    parts = F.transform(F.split(F.col(genres), r"\|"), lambda t: F.regexp_replace(t, r"^\s+|\s+$", ""))
    kept = F.filter(parts, lambda t: (t != "") & (t != NO_GENRES))
    return F.coalesce(F.array_distinct(kept), F.array().cast("array<string>"))


def movie_genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per movie and genre tag it carries (the multi-hot matrix in long form)."""
    m = read_table(spark, data_dir, "movies")
    return m.select("movie_id", F.explode(genre_tags()).alias("genre"))


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies per tag with its rank (most frequent first, ties by tag)."""
    counts = movie_genre_pairs(spark, data_dir).groupBy("genre").agg(F.count(F.lit(1)).alias("movies"))
    # One row per distinct tag: the ranking window sees the vocabulary, not the catalogue.
    w = Window.orderBy(F.desc("movies"), F.asc("genre"))
    return counts.withColumn("rnk", F.row_number().over(w).cast("int"))


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies carrying both tags, per unordered tag pair (the product of the multi-hot matrix
    with its transpose, as a join on the movie)."""
    pairs = movie_genre_pairs(spark, data_dir)
    a = pairs.select("movie_id", F.col("genre").alias("genre_a"))
    b = pairs.select("movie_id", F.col("genre").alias("genre_b"))
    both = a.join(b, "movie_id").where(F.col("genre_a") < F.col("genre_b"))
    return both.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("movies"))


TITLE_YEAR = r"^(.*) \(([0-9]{4})\)$"


def movie_title_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean name and release year of each title; a trailing ', The' moves to the front."""
    m = read_table(spark, data_dir, "movies").withColumn("t", strip_all("title"))
    has_year = F.col("t").rlike(TITLE_YEAR)
    rest = F.when(has_year, F.regexp_extract("t", TITLE_YEAR, 1)).otherwise(F.col("t"))
    year = F.when(has_year, F.regexp_extract("t", TITLE_YEAR, 2).cast("int"))
    m = m.withColumn("rest", strip_all(rest)).withColumn("year", year)
    name = F.when(F.col("rest").endswith(", The"),
                  F.concat(F.lit("The "), F.expr("substring(rest, 1, length(rest) - 5)"))).otherwise(F.col("rest"))
    return m.select("movie_id", name.alias("name"), "year")


def movies_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies per right-closed release-year bin with fixed edges; empty bins kept."""
    m = read_table(spark, data_dir, "movies")
    year = F.regexp_extract(strip_all("title"), r"\(([0-9]{4})\)$", 1)
    years = m.select(F.when(year != "", year.cast("int")).alias("year"))
    edges = F.array(*[F.lit(e) for e in DECADE_EDGES])
    counts = years.select(bin_index("year", edges).alias("bin")).where(F.col("bin").isNotNull()).groupBy("bin").agg(
        F.count(F.lit(1)).alias("movies")
    )
    spine = spark.createDataFrame(
        [(i, DECADE_EDGES[i], DECADE_EDGES[i + 1]) for i in range(len(DECADE_EDGES) - 1)], "bin int, lo int, hi int"
    )
    return spine.join(counts, "bin", "left").select("bin", "lo", "hi",
                                                    F.coalesce("movies", F.lit(0)).cast("long").alias("movies"))


def macro_period_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly periods (``yyyyQn``) with start and end days, GDP year-on-year and CPI
    quarter-on-quarter growth (NULL when the earlier quarter is missing)."""
    m = read_table(spark, data_dir, "macro_quarterly").withColumn(
        "ordinal", F.col("year") * 4 + F.col("quarter") - 1
    )
    prev_year = m.select((F.col("ordinal") + 4).alias("ordinal"), F.col("realgdp").alias("gdp_prev"))
    prev_q = m.select((F.col("ordinal") + 1).alias("ordinal"), F.col("cpi").alias("cpi_prev"))
    j = m.join(prev_year, "ordinal", "left").join(prev_q, "ordinal", "left")
    start = F.make_date("year", F.col("quarter") * 3 - 2, F.lit(1))
    return j.select(
        F.concat(F.col("year").cast("string"), F.lit("Q"), F.col("quarter").cast("string")).alias("period"),
        start.alias("start_day"),
        F.last_day(F.add_months(start, 2)).alias("end_day"),
        "realgdp",
        (safe_div("realgdp", "gdp_prev") - 1).alias("gdp_yoy"),
        (safe_div("cpi", "cpi_prev") - 1).alias("cpi_qoq"),
    )


def macro_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per quarter and series, missing cells kept as NULL."""
    m = read_table(spark, data_dir, "macro_quarterly")
    return to_long(m, ["year", "quarter"], MACRO_SERIES, "item", "value")


def macro_corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of series over pairwise-complete quarters."""
    m = read_table(spark, data_dir, "macro_quarterly")
    c = corr_matrix(m, MACRO_SERIES)
    return c.withColumn("corr", F.when((F.col("a") == F.col("b")) & F.col("corr").isNotNull(), F.lit(1.0))
                        .otherwise(F.col("corr")))


def embedding_pairwise_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean distance between every pair of embedding vectors (``vec_id_a < vec_id_b``)."""
    from quarry.operators.matrices import pairwise_distance

    return pairwise_distance(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")


def embedding_singular_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Singular values and numerical rank of the matrix of all embedding vectors."""
    from quarry.operators.matrices import singular_values

    return singular_values(read_table(spark, data_dir, "embeddings"), "embedding")


def matrix_neighbour_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the eight neighbours of every interior cell of the matrix of all embedding vectors."""
    return neighbour_sums(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding").withColumnRenamed("id", "vec_id")


def embedding_label_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner product of every embedding vector with the mean vector of every label."""
    vectors = read_table(spark, data_dir, "embeddings").where("embedding is not null")
    products = row_products(vectors.select("vec_id", "embedding"), mean_rows(vectors, "label", "embedding"))
    return products.select(F.col("a").alias("vec_id"), F.col("b").cast("int").alias("label"), F.col("product").alias("similarity"))


def embedding_heat_map(spark: SparkSession, data_dir: str, tile: int = 8) -> DataFrame:
    """Sums over tiles of the matrix of all embedding vectors, for an overview picture of it."""
    vectors = read_table(spark, data_dir, "embeddings").where("embedding is not null").select("vec_id", "embedding")
    cells = row_index(vectors, ["vec_id"], "i").select("i", F.posexplode("embedding").alias("j", "v"))
    return block_sum(cells.withColumn("v", F.col("v").cast("double")), tile).select(
        F.col("bi").alias("tile_row"), F.col("bj").alias("tile_column"), F.coalesce("v", F.lit(0.0)).alias("total"))


def embedding_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers that show odd embedding vectors: length, spread, first two positions as angle and radius, symmetry."""
    vectors = read_table(spark, data_dir, "embeddings").where(
        "embedding is not null and size(embedding) > 1 and forall(embedding, x -> x is not null)").select(
        "vec_id", F.col("embedding").cast("array<double>").alias("v"))
    centred = arrays.center("v")
    radius, angle = arrays.to_polar(F.col("v")[0], F.col("v")[1])
    length = F.sqrt(arrays.inner("v", "v"))
    return vectors.where(arrays.non_constant("v")).select(
        "vec_id", length.alias("length"), arrays.gaussian_kernel(length, 1.0, 0.1).alias("near_unit"),
        F.sqrt(arrays.inner(centred, centred) / F.size("v")).alias("spread"), radius.alias("radius"), angle.alias("angle"),
        arrays.inner("v", arrays.reverse("v")).alias("mirrored"), arrays.inner("v", arrays.rotate("v", 1)).alias("shifted"),
        F.size(arrays.nonzero_positions("v")).alias("n_nonzero"),
        arrays.point_line_distance(F.col("v")[0], F.col("v")[1], F.lit(0.0), F.lit(0.0), F.lit(1.0), F.lit(1.0)).alias("off_diagonal"))


def macro_seasonal_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each series after taking off the means of its year and of its quarter."""
    cells = macro_long_form(spark, data_dir).where("value is not null")
    mean = lambda name, *by: cells.groupBy("item", *by).agg(F.avg("value").alias(name))
    spread = cells.join(mean("of_year", "year"), ["item", "year"]).join(mean("of_quarter", "quarter"), ["item", "quarter"]).join(mean("of_all"), "item")
    return spread.select("year", "quarter", "item", (F.col("value") - F.col("of_year") - F.col("of_quarter") + F.col("of_all")).alias("residual"))


def macro_pair_grid(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Quarters per cell of a grid over every two macro series, the numbers behind a scatter matrix."""
    return arrays.pair_grid(read_table(spark, data_dir, "macro_quarterly"), MACRO_SERIES, bins)


def movie_title_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a title's year stands, how often it contains 'the', and the title as a numbered line for a printed list."""
    movies = read_table(spark, data_dir, "movies")
    year, start, end = strings.regex_search("title", r"\([0-9]{4}\)")
    plain = F.replace("title", F.lit("&"), F.lit("and"))
    return movies.select("movie_id", year.alias("year"), start.alias("year_start"), end.alias("year_end"),
                         strings.find("title", ", The").alias("article_at"), strings.count_literal(F.lower("title"), "the").alias("n_the"),
                         F.format_string("%d. %s", "movie_id", plain).alias("line"))
