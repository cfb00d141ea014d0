"""Dropout analytics: at-risk students without an alert, feature engineering, and model training and scoring."""

from collections.abc import Sequence
from datetime import date
from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from ciranda.functions.dates import age_on, month_label
from ciranda.functions.numbers import flag, percentage
from ciranda.operators.merge import filter_new_rows
from ciranda.operators.numbering import with_prefix_sum
from ciranda.operators.relational import lookup, top_n_per_group
from ciranda.settings import (
    PREDICTION_DATE,
    RISK_THRESHOLD,
    RUN_DATE,
    TRAINING_FORTNIGHTS,
)
from ciranda.sources.extracts import Source, Tables, open_tables
from ciranda.sources.store import Store
from ciranda.sources.views import (
    get_active_enrolments,
    sum_session_counts,
    alert_severity,
    count_sessions,
    get_open_alerts,
    select_parent_columns,
    session_month,
)
from ciranda.sources.workspace import materialize

SCORES = "probabilidades_evasao"
QUALITY = "qualidade_modelo_evasao"
MODEL = "modelo_evasao"

# Model features. Attendance rates are smoothed towards an 85% prior to limit the effect of small session counts.
_FEATURE_EXPRESSIONS = (
    "(presencas + 3.4) / (total_aulas + 4)",
    "(presencas_recentes + 1.7) / (aulas_recentes + 2)",
    "least(greatest(idade, 7), 15)",
    "log1p(alertas)",
    "log1p(alertas_evasao)",
    "nivel_maximo",
    "log1p(cancelamentos)",
    # Older snapshots have a longer label window in which to observe a dropout; this feature controls for that.
    "log1p(fortnights_back)",
)


def at_risk_without_alert(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    threshold: int = RISK_THRESHOLD,
) -> DataFrame:
    """Return enrolled students with no open alert whose latest monthly attendance rate is below ``threshold``."""
    tables = open_tables(spark, source)
    sessions = count_sessions(
        tables["tb_frequencia"].filter(col("data_aula") < run_date),
        "fk_matricula",
        session_month(),
    )
    monthly_counts = sum_session_counts(
        sessions.join(
            select_parent_columns(tables, "tb_matricula", "fk_aluno"), "fk_matricula"
        ),
        "fk_aluno",
        "mes",
    )
    at_risk = (
        top_n_per_group(monthly_counts, ["fk_aluno"], [desc("mes")])
        .withColumn("mes_referencia", month_label("mes"))
        .withColumn("taxa_presenca_pct", percentage("presencas", "total_aulas"))
        .filter(col("taxa_presenca_pct") < threshold)
        .join(
            get_active_enrolments(tables).select("fk_aluno").distinct(),
            "fk_aluno",
            "left_semi",
        )
        .join(select_parent_columns(tables, "tb_aluno", "nome_aluno"), "fk_aluno")
    )
    return filter_new_rows(
        at_risk, get_open_alerts(tables).select("fk_aluno").distinct(), ["fk_aluno"]
    ).selectExpr(
        "fk_aluno AS pk_aluno",
        "nome_aluno",
        "mes_referencia",
        "total_aulas",
        "presencas",
        "taxa_presenca_pct",
    )


def dropout_features(
    spark: SparkSession, source: Source, *, as_of: date = PREDICTION_DATE
) -> DataFrame:
    """Return point-in-time dropout features for each enrolment that is open on ``as_of`` and started that year.

    Only the label ``evadiu`` uses data after ``as_of``: it flags whether the enrolment is currently cancelled.
    """
    return _build_features(open_tables(spark, source), as_of).select(
        "pk_matricula",
        "idade",
        "total_aulas",
        "presencas",
        percentage("presencas", "total_aulas").alias("taxa_presenca_pct"),
        "alertas",
        "alertas_evasao",
        "nivel_maximo",
        "cancelamentos",
        "evadiu",
    )


def dropout_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: date = PREDICTION_DATE,
    training_fortnights: int = TRAINING_FORTNIGHTS,
) -> DataFrame:
    """Train a model on the cancellations known on ``as_of`` and predict each open enrolment's dropout probability.

    A logistic regression is fitted to historical feature snapshots, labelled with whether the
    enrolment was cancelled by ``as_of``; no later data leaks into a score. The model, the scores, and
    their AUC against later cancellations are published together. Returns the scores.

    Snapshots are taken 1 to ``training_fortnights`` fortnights before ``as_of``. This bounds the
    training set: only cancellations within that window become positive labels.
    """
    tables = open_tables(spark, source, verify=True)
    store = Store(spark, output)
    features = materialize(
        _build_features(tables, as_of, range(training_fortnights + 1))
    )
    model = _fit_model(features.filter("fortnights_back > 0"), as_of)
    store.marks[MODEL] = f"_models/{uuid4().hex}"
    model.save(f"{store.root}/{store.marks[MODEL]}")
    scored = _score_enrolments(model, features.filter("fortnights_back = 0"))
    store.replace(SCORES, scored.select("pk_matricula", "probabilidade", "evadiu"))
    store.replace(QUALITY, compute_auc(store[SCORES]))
    store.publish()
    return store[SCORES].drop("evadiu")


def score_with_saved_model(
    spark: SparkSession, source: Source, *, model_store: str, as_of: date
) -> DataFrame:
    """Score the enrolments open on ``as_of`` with the model that ``dropout_model`` published in a store."""
    store = Store(spark, model_store)
    model = LogisticRegressionModel.load(f"{store.root}/{store.marks[MODEL]}")
    return _score_enrolments(
        model, _build_features(open_tables(spark, source), as_of)
    ).select("pk_matricula", "probabilidade")


def compute_auc(scores: DataFrame) -> DataFrame:
    """Return one row with ``auc``: the probability that a dropout scores above a non-dropout, ties counting half.

    The exact ROC AUC is computed from a prefix sum over the distinct scores, which avoids a cross join.
    """
    score_counts = scores.groupBy("probabilidade").agg(
        count("*").alias("tied"), F.sum("evadiu").alias("dropouts")
    )
    return (
        with_prefix_sum(score_counts, "outscored", "tied - dropouts", ["probabilidade"])
        .selectExpr(
            "coalesce(sum(tied), 0) AS matriculas",
            "coalesce(sum(dropouts), 0) AS evasoes",
            "sum(dropouts * (outscored + (tied - dropouts) / 2)) AS wins",
        )
        .selectExpr(
            "matriculas",
            "evasoes",
            "try_divide(wins, double(evasoes) * (matriculas - evasoes)) AS auc",
        )
    )


def _fit_model(historical_features: DataFrame, as_of: date) -> LogisticRegressionModel:
    examples = historical_features.selectExpr(
        f"array({', '.join(f'double({expr})' for expr in _FEATURE_EXPRESSIONS)}) AS inputs",
        f"if(evadiu = 1 AND data_encerramento <= DATE'{as_of}', 1, 0) AS label",
        "1d AS weight",
    )
    # Add one low-weight synthetic example per class so the fit is defined even with no training data.
    labels = examples.sparkSession.range(2, numPartitions=1)
    prior = labels.selectExpr(
        f"array_repeat(0d, {len(_FEATURE_EXPRESSIONS)})", "int(id)", "0.01d"
    )
    training = examples.union(prior).withColumn("features", array_to_vector("inputs"))
    return LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-4).fit(training)


def _score_enrolments(model: LogisticRegressionModel, features: DataFrame) -> DataFrame:
    """Apply the model as a column expression to avoid building vectors or sending the model to executors."""
    weights = model.coefficients.toArray().tolist()
    terms = (
        f"{weight}d * double({expr})"
        for weight, expr in zip(weights, _FEATURE_EXPRESSIONS, strict=True)
    )
    return features.selectExpr(
        "*",
        f"1 / (1 + exp(-({model.intercept}d + {' + '.join(terms)}))) AS probabilidade",
    )


def _build_features(
    tables: Tables, as_of: date, fortnights_back: Sequence[int] = (0,)
) -> DataFrame:
    """Build point-in-time features, with one row per snapshot date and enrolment open on that date.

    ``fortnights_back`` gives each snapshot's offset from ``as_of``. Attendance is scanned once and
    pre-aggregated by fortnight, regardless of the number of snapshots.
    """

    def explode_snapshots(df: DataFrame) -> DataFrame:
        snapshots = df.selectExpr(
            "*",
            f"explode(array({', '.join(map(str, fortnights_back))})) AS fortnights_back",
        )
        return snapshots.selectExpr(
            "*", f"date_sub(DATE'{as_of}', 14 * fortnights_back) AS day"
        )

    # Recent attendance covers a snapshot's last two fortnights, so sessions before the oldest window share a bucket.
    fortnight = F.expr(
        f"least(datediff(DATE'{as_of}', data_aula) div 14, {max(fortnights_back) + 2}) AS fortnight"
    )
    attendance = (
        explode_snapshots(
            count_sessions(
                tables["tb_frequencia"].filter(col("data_aula") <= as_of),
                "fk_matricula",
                fortnight,
            )
        )
        .filter("fortnight >= fortnights_back")
        .groupBy(col("fk_matricula").alias("pk_matricula"), "fortnights_back")
        .agg(
            F.expr("sum(total_aulas) AS total_aulas"),
            F.expr("sum(presencas) AS presencas"),
            F.expr(
                "sum(total_aulas) FILTER (WHERE fortnight < fortnights_back + 2) AS aulas_recentes"
            ),
            F.expr(
                "sum(presencas) FILTER (WHERE fortnight < fortnights_back + 2) AS presencas_recentes"
            ),
        )
    )
    alerts = tables["tb_alerta"].select(
        "fk_aluno",
        col("data_alerta").alias("known_on"),
        "tipo_alerta",
        alert_severity().alias("level"),
    )
    cancellations = (
        tables["tb_matricula"]
        .filter("situacao_matricula = 'cancelada'")
        .selectExpr("fk_aluno", "data_encerramento AS known_on", "true AS cancelled")
    )
    history = (
        explode_snapshots(alerts.unionByName(cancellations, allowMissingColumns=True))
        .filter("known_on <= day")
        .groupBy("fk_aluno", "fortnights_back")
        .agg(
            F.expr("count_if(cancelled IS NULL) AS alertas"),
            F.expr("count_if(tipo_alerta = 'Evasao Iminente') AS alertas_evasao"),
            F.expr("max(level) AS nivel_maximo"),
            F.expr("count(cancelled) AS cancelamentos"),
        )
    )
    open_enrolments = (
        explode_snapshots(
            tables["tb_matricula"].join(
                select_parent_columns(tables, "tb_aluno", "data_nascimento"), "fk_aluno"
            )
        )
        .filter("data_matricula >= trunc(day, 'year') AND data_matricula <= day")
        .filter("data_encerramento IS NULL OR data_encerramento > day")
        .select(
            "pk_matricula",
            "fk_aluno",
            "fortnights_back",
            age_on("data_nascimento", "day").alias("idade"),
            flag("situacao_matricula = 'cancelada'").alias("evadiu"),
            "data_encerramento",
        )
        .join(attendance, ["pk_matricula", "fortnights_back"], "left")
    )
    return lookup(
        open_enrolments, history, ["fk_aluno", "fortnights_back"], "left"
    ).fillna(0)
