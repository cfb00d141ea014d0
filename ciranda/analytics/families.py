"""Group students into extended families."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from ciranda.operators.components import connected_components
from ciranda.operators.relational import lookup
from ciranda.sources.extracts import Source, open_tables


def family_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each student's family id and size, where a family is a connected component of the family links.

    The family id is the lowest student key in the component. Links to unknown students are ignored.
    """
    tables = open_tables(spark, source)
    students = tables["tb_aluno"].select("pk_aluno")
    edges = tables["tb_vinculo_familiar"].select("fk_aluno", "fk_aluno_2")
    for join_key in edges.columns:
        edges = edges.join(students.toDF(join_key), join_key, "left_semi")
    components = connected_components(edges).toDF("pk_aluno", "id_familia")
    sizes = components.groupBy("id_familia").agg(expr("count(*) + 1 AS tamanho"))
    family_id = coalesce("id_familia", "pk_aluno")
    members = students.join(components, "pk_aluno", "left").withColumn(
        "id_familia", family_id
    )
    return lookup(members, sizes, "id_familia", "left").selectExpr(
        "pk_aluno", "id_familia", "coalesce(tamanho, 1) AS tamanho"
    )
