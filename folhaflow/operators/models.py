"""Learned groupings and scores: unit clusters, position-code proposals,
position-label clusters, amount anomaly scores and next-month forecasts.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from folhaflow.functions.hashing import packed, unpacked
from folhaflow.operators.ranking import median_ranks, rank_values
from folhaflow.operators.views import pair_single_rows
from folhaflow.runtime import broadcast_if_small, stored


def unit_features(silver: DataFrame) -> DataFrame:
    """Per unit: mean cents and rows per distinct registration, standardised.

    Units are non-NULL codes with at least one amount. Each feature is scaled
    to mean 0 and population standard deviation 1 across units (left at 0
    when the deviation is 0).
    """
    raw = (
        silver.where(F.col("codigo_unidade_gestora").isNotNull())
        .groupBy("codigo_unidade_gestora")
        .agg(
            F.avg("valor_vantagem_cents").alias("f1"),
            F.count(F.lit(1)).alias("_rows"),
            F.countDistinct("matricula").alias("_regs"),
        )
        .where(F.col("f1").isNotNull())
        .withColumn(
            "f2",
            F.when(F.col("_regs") > 0, F.col("_rows") / F.col("_regs")).otherwise(F.col("_rows").cast("double")),
        )
    )
    stats = raw.agg(
        F.avg("f1").alias("m1"), F.stddev_pop("f1").alias("s1"), F.avg("f2").alias("m2"), F.stddev_pop("f2").alias("s2")
    )

    def z(f: str, m: str, s: str) -> Column:
        return F.when(F.col(s) > 0, (F.col(f) - F.col(m)) / F.col(s)).otherwise(F.lit(0.0))

    return pair_single_rows(raw, stats).select(
        "codigo_unidade_gestora", z("f1", "m1", "s1").alias("x1"), z("f2", "m2", "s2").alias("x2")
    )


def _distances(centroids: list[tuple[float, float]]) -> list[Column]:
    return [(F.col("x1") - F.lit(c1)) ** 2 + (F.col("x2") - F.lit(c2)) ** 2 for c1, c2 in centroids]


def _nearest(centroids: list[tuple[float, float]]) -> Column:
    """Index of the nearest centroid by squared distance, ties to the lower index.

    The k centroids are literals in the expression, so assignment is a
    narrow projection with nothing joined or broadcast.
    """
    distances = F.array(*_distances(centroids))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def kmeans_fixed_point(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Lloyd's k-means run until no unit changes cluster, clusters numbered by centroid x1.

    Seeds come from k-means|| (Spark ML). At the end every unit sits at its
    nearest centroid, and each centroid is its members' mean. The features are
    stored once, and only the k centroids reach the driver. There are at most as
    many clusters as different points.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    features = stored(features, "unit-features")
    k = min(k, features.select("x1", "x2").distinct().limit(k).count())
    if k == 0:
        return features.select(
            "codigo_unidade_gestora", "x1", "x2",
            F.lit(None).cast("int").alias("cluster"),
            F.lit(None).cast("double").alias("centroid_x1"),
            F.lit(None).cast("double").alias("centroid_x2"),
        )
    vec = VectorAssembler(inputCols=["x1", "x2"], outputCol="_v").transform(features)
    model = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=50).fit(vec)
    centroids = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    return settle_clusters(features, centroids, k)


def settle_clusters(features: DataFrame, centroids: list[tuple[float, float]], k: int) -> DataFrame:
    """Move units and centroids in turn, from any start, until no unit changes cluster."""
    assigned = stored(features.withColumn("cluster", _nearest(centroids)), "unit-clusters")
    while True:
        members = assigned.groupBy("cluster").agg(F.avg("x1").alias("m1"), F.avg("x2").alias("m2")).collect()
        centroids = [(r["m1"], r["m2"]) for r in sorted(members, key=lambda r: r["cluster"])]
        full = len(centroids) == k
        if not full:
            # A cluster ran empty: the unit farthest from all centroids starts a new one.
            apart = F.array_min(F.array(*_distances(centroids)))
            far = assigned.orderBy(apart.desc(), "codigo_unidade_gestora").first()
            centroids.append((far["x1"], far["x2"]))
        moved = stored(assigned.withColumn("before", F.col("cluster")).withColumn("cluster", _nearest(centroids)), "unit-clusters")
        changed = moved.where("cluster != before").limit(1).count()
        assigned = moved.drop("before")
        if full and not changed:
            break

    order = sorted(range(k), key=lambda i: (centroids[i], i))
    numbered = F.array(*[F.struct(F.lit(order.index(i)).alias("n"), *map(F.lit, centroids[i])) for i in range(k)])
    own = F.get(numbered, F.col("cluster"))
    return assigned.select(
        "codigo_unidade_gestora",
        "x1",
        "x2",
        own["n"].cast("int").alias("cluster"),
        own["col2"].alias("centroid_x1"),
        own["col3"].alias("centroid_x2"),
    )


def _label_key_udf(keep_levels: bool = False):
    # Built inside a function so the worker receives the code by value and
    # needs only the standard library.
    def keys(labels: pd.Series) -> pd.Series:
        import re
        import unicodedata as ud

        # Common abbreviations in position titles and their full words.
        expansions = {
            "PROF": "PROFESSOR",
            "PROFA": "PROFESSOR",
            "PROFESSORA": "PROFESSOR",
            "AUX": "AUXILIAR",
            "ASSIST": "ASSISTENTE",
            "ASS": "ASSISTENTE",
            "TEC": "TECNICO",
            "ENF": "ENFERMAGEM",
            "ADM": "ADMINISTRATIVO",
            "ADMIN": "ADMINISTRATIVO",
            "SERV": "SERVICOS",
            "GER": "GERAL",
            "AG": "AGENTE",
            "ESP": "ESPECIAL",
            "SEC": "SECRETARIO",
            "DIR": "DIRETOR",
            "COORD": "COORDENADOR",
            "MOT": "MOTORISTA",
        }
        # Level and workload marks that do not change the job itself.
        level = re.compile(r"^(I{1,3}|IV|V|VI{0,3}|IX|X|[0-9]+H?|NIVEL|NIV|CLASSE|[A-E])$")

        def one(text):
            if text is None:
                return None
            folded = "".join(ch for ch in ud.normalize("NFD", text) if not ud.combining(ch)).upper()
            words = re.split(r"[^A-Z0-9]+", folded)
            kept = []
            for w in words:
                if not w:
                    continue
                if level.match(w):
                    # Longer numbers are position codes that were typed into the label.
                    if keep_levels and not re.match(r"[0-9]{3}", w):
                        kept.append(f"={w}")
                    continue
                w = expansions.get(w, w)
                # Feminine endings and doubled letters vary in spelling.
                w = re.sub(r"(.)\1+", r"\1", w)
                if len(w) > 4 and w.endswith("A"):
                    w = w[:-1] + "O"
                kept.append(w)
            return " ".join(kept) or None

        return labels.map(one)

    return pandas_udf(keys, "string")


def position_label_keys(labels: DataFrame, label_col: str) -> DataFrame:
    """Add ``label_key``: the label folded, abbreviations expanded, levels removed."""
    return labels.withColumn("label_key", _label_key_udf()(F.col(label_col)))


def cargo_label_clusters(silver: DataFrame) -> DataFrame:
    """Groups of position labels that name the same job.

    Distinct labels are keyed once each (the Python step sees each label
    once), then grouped by key.
    """
    labels = (
        silver.where(F.col("descricao_cargo_limpa").isNotNull())
        .groupBy("descricao_cargo_limpa")
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("codigo_cargo").alias("codes"))
    )
    keyed = position_label_keys(labels, "descricao_cargo_limpa").where(F.col("label_key").isNotNull())
    return keyed.groupBy("label_key").agg(
        F.array_sort(F.collect_list("descricao_cargo_limpa")).alias("labels"),
        F.count(F.lit(1)).cast("long").alias("variants"),
        F.sum("n").cast("long").alias("rows"),
    )


def infer_position_codes(silver: DataFrame, least_similarity: float = 0.6) -> DataFrame:
    """Propose a position code for each uncoded label, learned from the words of coded labels.

    A label is the set of its folded words and level marks (I, II, 40H), each
    weighted by its rarity among all labels. The proposal is the code of the most
    similar coded label by cosine, ties going to the code with more rows, then the
    smallest. One row per uncoded label: a label like no coded one has a NULL
    proposal. ``confidence`` is the similarity and ``support`` the coded label's rows.
    """
    labels = stored(
        silver.where(F.col("descricao_cargo_limpa").isNotNull())
        .groupBy(F.col("descricao_cargo_limpa").alias("label"), "codigo_cargo")
        .agg(F.count(F.lit(1)).alias("rows")),
        "position-labels",
    )
    keys = labels.select("label").distinct().withColumn("key", _label_key_udf(keep_levels=True)(F.col("label")))
    words = stored(
        keys.where("key IS NOT NULL").select("label", F.explode(F.array_distinct(F.split("key", " "))).alias("word")),
        "position-words",
    )
    total = keys.count()
    weights = words.groupBy("word").agg(F.log(F.lit(total + 1.0) / F.count(F.lit(1))).alias("weight"))
    weighted = words.join(weights, "word")
    lengths = weighted.groupBy("label").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    weighted = weighted.join(lengths, "label").select("label", "word", (F.col("weight") / F.col("length")).alias("weight"))

    uncoded = labels.where("codigo_cargo IS NULL").select("label", "rows")
    coded = labels.where("codigo_cargo IS NOT NULL")
    wanted = weighted.join(uncoded, "label", "left_semi")
    known = weighted.join(coded.select("label").distinct(), "label", "left_semi").select(
        F.col("label").alias("like"), "word", F.col("weight").alias("other")
    )
    similar = wanted.join(known, "word").groupBy("label", "like").agg(F.sum(F.col("weight") * F.col("other")).alias("similarity"))
    options = similar.where(F.col("similarity") >= least_similarity).join(
        coded.select(F.col("label").alias("like"), "codigo_cargo", F.col("rows").alias("support")), "like"
    )
    rank = F.struct(-F.round("similarity", 9), -F.col("support"), "codigo_cargo")
    best = options.groupBy("label").agg(F.min_by(F.struct("codigo_cargo", "support", "similarity"), rank).alias("best"))
    return uncoded.join(best, "label", "left").select(
        F.col("label").alias("descricao_cargo_limpa"),
        "rows",
        F.col("best.codigo_cargo").alias("proposed_codigo_cargo"),
        F.col("best.support").alias("support"),
        F.round("best.similarity", 6).alias("confidence"),
    )


def _with_group(rows: DataFrame, stats: DataFrame, key: str) -> DataFrame:
    """Left join per-group statistics; rows without a key take no part in a shuffle."""
    stats = stored(stats, f"{key}-statistics")
    small = broadcast_if_small(stats)
    if small is not stats:
        return rows.join(small, key, "left")
    none = [F.lit(None).cast(f.dataType).alias(f.name) for f in stats.schema.fields if f.name != key]
    # The statistics are hashed, so the rows need no sort.
    found = rows.where(F.col(key).isNotNull()).join(stats.hint("shuffle_hash"), key, "left")
    return found.unionByName(rows.where(F.col(key).isNull()).select("*", *none))


def amount_anomaly_scores(silver: DataFrame) -> DataFrame:
    """Robust z-scores of each row's cents against its position code, its unit and its own history.

    The history is all amounts of the same registration.

    Rows without an amount get no score.

    Each reference group's median and median absolute deviation are exact;
    a score is |cents - median| / (1.4826 MAD), NULL where a group has no
    spread, and ``anomaly_score`` is the largest of the three.
    """
    rows = stored(
        silver.select(
            packed("_row_hash").alias("_row_hash"),
            "ano_mes",
            "codigo_cargo",
            "codigo_unidade_gestora",
            "matricula",
            "valor_vantagem_cents",
        ),
        "scored-rows",
    )

    def robust(df: DataFrame, key: str, prefix: str) -> DataFrame:
        base = df.where(F.col(key).isNotNull())
        med = rank_values(base, [key], "valor_vantagem_cents", median_ranks("_n"), count_col="_n").select(
            key, ((F.col("_lo") + F.col("_hi")) / 2).alias(f"{prefix}_median")
        )
        dev = _with_group(base, med, key).withColumn("_dev", F.abs(F.col("valor_vantagem_cents") - F.col(f"{prefix}_median")))
        mad = rank_values(dev, [key], "_dev", median_ranks("_n"), count_col="_n").select(
            key, ((F.col("_lo") + F.col("_hi")) / 2).alias(f"{prefix}_mad")
        )
        return med.join(mad, key)

    by_cargo = robust(rows, "codigo_cargo", "cargo")
    by_unit = robust(rows, "codigo_unidade_gestora", "unit")
    by_history = robust(rows, "matricula", "history")
    scored = _with_group(rows, by_cargo, "codigo_cargo")
    scored = _with_group(scored, by_unit, "codigo_unidade_gestora")
    scored = _with_group(scored, by_history, "matricula")

    def z(prefix: str) -> Column:
        return F.when(
            F.col(f"{prefix}_mad") > 0,
            F.abs(F.col("valor_vantagem_cents") - F.col(f"{prefix}_median")) / (F.lit(1.4826) * F.col(f"{prefix}_mad")),
        )

    return scored.select(
        unpacked("_row_hash").alias("_row_hash"),
        "ano_mes",
        "codigo_cargo",
        "codigo_unidade_gestora",
        "valor_vantagem_cents",
        F.col("cargo_median").cast("double").alias("cargo_median_cents"),
        z("cargo").alias("cargo_score"),
        F.col("unit_median").cast("double").alias("unit_median_cents"),
        z("unit").alias("unit_score"),
        F.col("history_median").cast("double").alias("history_median_cents"),
        z("history").alias("history_score"),
        F.greatest(z("cargo"), z("unit"), z("history")).alias("anomaly_score"),
    )


def period_total_forecast(silver: DataFrame) -> DataFrame:
    """Next month's total cents and registrations per municipality by a linear trend.

    The next month is the one after the latest month of any municipality. All
    months of a municipality are fitted by least squares (sums only, no per-group
    collection); with one month the forecast repeats it. No forecast is below zero.
    """
    monthly = (
        silver.where(F.col("nome_municipio").isNotNull() & F.col("competencia_date").isNotNull())
        .groupBy("nome_municipio", "competencia_date")
        .agg(
            F.coalesce(F.sum("valor_vantagem_cents"), F.lit(0)).cast("double").alias("y"),
            F.countDistinct("matricula").cast("double").alias("r"),
        )
        .withColumn("t", (F.year("competencia_date") * 12 + F.month("competencia_date")).cast("double"))
    )
    monthly = stored(monthly, "monthly-totals")
    latest = monthly.agg(F.max("t").alias("t")).first()["t"]
    fit = monthly.groupBy("nome_municipio").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("t").alias("mt"),
        F.avg("y").alias("my"),
        F.avg("r").alias("mr"),
        F.covar_pop("t", "y").alias("cty"),
        F.covar_pop("t", "r").alias("ctr"),
        F.var_pop("t").alias("vt"),
    )
    nxt = F.lit(latest).cast("double") + 1

    def predict(mean: str, cov: str) -> Column:
        slope = F.when(F.col("vt") > 0, F.col(cov) / F.col("vt")).otherwise(F.lit(0.0))
        return F.greatest(F.lit(0.0), F.col(mean) + slope * (nxt - F.col("mt")))

    month_index = nxt.cast("long") - 1
    year = (month_index / 12).cast("long")
    month = month_index - year * 12 + 1
    return fit.select(
        "nome_municipio",
        F.format_string("%04d%02d", year, month).alias("forecast_ano_mes"),
        F.col("n").cast("long").alias("months_used"),
        F.round(predict("my", "cty")).cast("long").alias("forecast_total_cents"),
        F.round(predict("mr", "ctr"), 1).alias("forecast_matriculas"),
    )
