"""Data quality audits of the operational tables. Each audit returns a DataFrame of rule violations."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collate, count, expr, rtrim

from ciranda.functions.dates import age_on
from ciranda.functions.identifiers import cpf_error, malformed_contact_sql
from ciranda.operators.merge import filter_new_rows
from ciranda.operators.partitioning import repartition_by_row_count
from ciranda.operators.relational import union_all
from ciranda.quality.rules import (
    CHECK_RULE,
    DOMAIN_RULES,
    any_broken,
    list_rules,
    row_rules,
)
from ciranda.settings import MAX_AGE, MIN_AGE
from ciranda.sources.catalog import (
    REDELIVERED_TABLES,
    TABLES,
    ArrayField,
    Table,
    get_referencing_keys,
    get_declared_tables,
)
from ciranda.sources.extracts import Source, Tables, open_tables

# Tables whose unique key contains free text, so the same value may have several spellings.
_FREE_TEXT_KEYS = ("tb_turma", "tb_repasse", "tb_gasto", "tb_fatura")


def audit_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Find missing required values (``nulo``), out-of-domain values (``dominio``) and overlong text (``tamanho``)."""
    return _find_rule_violations(open_tables(spark, source), DOMAIN_RULES)


def audit_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Find check constraint violations: ID and month formats, positive amounts, band limits and shift times."""
    return _find_rule_violations(open_tables(spark, source), [CHECK_RULE]).drop("regra")


def _find_rule_violations(tables: Tables, rule_kinds: Collection[str]) -> DataFrame:
    """Return one row per record and violated rule. Each table is scanned once, and only invalid rows are unpivoted."""
    violation_dfs = []
    for table in get_declared_tables(tables):
        rules = [
            rule
            for rule in row_rules(table) + list_rules(table)
            if rule.kind in rule_kinds
        ]
        if not rules:
            continue
        stack_args = ", ".join(
            f"'{rule.column}', '{rule.kind}', {rule.broken}" for rule in rules
        )
        violations = (
            tables[table.name]
            .filter(any_broken(rules))
            .selectExpr(
                *_row_identifier_exprs(table),
                f"stack({len(rules)}, {stack_args}) AS (coluna, regra, broken)",
            )
            .filter("broken")
            .drop("broken")
        )
        violation_dfs.append(
            violations.distinct() if table.name in REDELIVERED_TABLES else violations
        )
    return union_all(violation_dfs)


def audit_tax_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Find students, guardians and staff whose CPF is malformed, is a trivial sequence or has a wrong check digit."""
    tables = open_tables(spark, source)
    tax_ids = union_all(
        tables[table.name].selectExpr(
            *_row_identifier_exprs(table), f"{field.name} AS cpf"
        )
        for table in get_declared_tables(tables)
        for field in table.fields
        if field.is_cpf
    )
    return tax_ids.withColumn("regra", cpf_error("cpf")).filter("regra IS NOT NULL")


def audit_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Find malformed email addresses and phone numbers of guardians and staff, with their 1-based array position."""
    tables = open_tables(spark, source)
    contacts = union_all(
        tables[name].selectExpr(
            *_row_identifier_exprs(TABLES[name]), "posexplode(contatos) AS (pos, entry)"
        )
        for name in ("tb_responsavel", "tb_funcionario")
    )
    return contacts.filter(
        malformed_contact_sql("entry.tipo_contato", "entry.valor_contato")
    ).selectExpr(
        "tabela",
        "chave",
        "pos + 1 AS posicao",
        "entry.tipo_contato",
        "entry.valor_contato",
    )


def audit_unique_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find unique key violations, redelivered records and arrays that contain duplicate values."""
    tables = open_tables(spark, source)
    violation_dfs = []
    for table in get_declared_tables(tables):
        violation_dfs += [
            _find_duplicate_keys(tables[table.name], table, key)
            for key in table.unique_keys
        ]
        violation_dfs += [
            _find_duplicate_entries(tables[table.name], table, field)
            for field in table.lists
        ]
    return union_all(violation_dfs)


def _find_duplicate_keys(
    df: DataFrame, table: Table, key: tuple[str, ...]
) -> DataFrame:
    """Find duplicate keys, counting each record once. Redelivered ``copies`` are reported as a separate group."""
    records = df.dropna(subset=list(key))
    if table.name in REDELIVERED_TABLES:
        copies_expr = (
            "explode(if(count > 1, array(NULL, count), array(bigint(NULL)))) AS copies"
        )
        records = (
            repartition_by_row_count(records, *key)
            .groupBy(table.key, *key)
            .count()
            .selectExpr(table.key, *key, copies_expr)
        )
    else:
        records = records.selectExpr(table.key, *key, "bigint(NULL) AS copies")
    return (
        records.groupBy(*key, expr(f"if(copies IS NULL, NULL, {table.key}) AS copied"))
        .agg(
            F.min(table.key).alias("menor_chave"),
            expr("sum(coalesce(copies, 1)) AS ocorrencias"),
        )
        .filter("ocorrencias > 1")
        .selectExpr(
            f"'{table.name}' AS tabela",
            f"if(copied IS NULL, '{','.join(key)}', '{table.key}') AS colunas",
            "menor_chave",
            "ocorrencias",
        )
    )


def _find_duplicate_entries(
    df: DataFrame, table: Table, array_field: ArrayField
) -> DataFrame:
    field_path = f"{array_field.name}.{array_field.unique}"
    return (
        df.filter(f"size({field_path}) > size(array_distinct({field_path}))")
        .selectExpr(
            f"{table.key} AS menor_chave",
            f"explode(array_compact({field_path})) AS value",
        )
        .groupBy("menor_chave", "value")
        .count()
        .filter("count > 1")
        .groupBy("menor_chave")
        .agg(F.sum("count").alias("ocorrencias"))
        .selectExpr(
            f"'{table.name}' AS tabela",
            f"'{field_path}' AS colunas",
            "menor_chave",
            "ocorrencias",
        )
    )


def audit_collated_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate text keys, ignoring case, accents and trailing spaces, and count their distinct spellings.

    Rows are pre-aggregated by exact key, so the more expensive collation runs only once per spelling.
    """
    tables = open_tables(spark, source)
    violation_dfs = []
    for name in _FREE_TEXT_KEYS:
        table = TABLES[name]
        (key,) = table.unique_keys
        string_cols = {field.name for field in table.fields if field.type == "string"}
        violation_dfs.append(
            tables[name]
            .dropna(subset=list(key))
            .groupBy(*key)
            .agg(F.min(table.key).alias("lowest"), count("*").alias("records"))
            .groupBy(
                *(
                    collate(rtrim(col), "UNICODE_CI_AI") if col in string_cols else col
                    for col in key
                )
            )
            .agg(
                F.min("lowest").alias("menor_chave"),
                F.sum("records").alias("ocorrencias"),
                count("*").alias("grafias"),
            )
            .filter("ocorrencias > 1")
            .selectExpr(f"'{name}' AS tabela", "menor_chave", "ocorrencias", "grafias")
        )
    return union_all(violation_dfs)


def audit_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find orphaned foreign keys. All references to the same parent table are checked in a single join."""
    tables = open_tables(spark, source)
    orphan_dfs = []
    for parent in get_declared_tables(tables):
        fk_dfs = [
            tables[child.name].selectExpr(
                *_row_identifier_exprs(child),
                f"'{field.name}' AS coluna",
                f"{field.name} AS valor",
            )
            for child, field in get_referencing_keys(parent.name, tables)
        ]
        if fk_dfs:
            parent_keys = tables[parent.name].selectExpr(f"{parent.key} AS valor")
            orphan_dfs.append(
                filter_new_rows(
                    union_all(fk_dfs).filter("valor IS NOT NULL"),
                    parent_keys,
                    ["valor"],
                )
            )
    return union_all(orphan_dfs).distinct()


def audit_student_ages(spark: SparkSession, source: Source) -> DataFrame:
    """Find students who were outside the allowed age range on their registration date."""
    return (
        open_tables(spark, source)["tb_aluno"]
        .selectExpr(
            "pk_aluno", "data_nascimento", "date(data_criacao) AS data_cadastro"
        )
        .withColumn("idade", age_on("data_nascimento", "data_cadastro"))
        .filter(f"idade < {MIN_AGE} OR idade > {MAX_AGE}")
    )


def audit_self_links(spark: SparkSession, source: Source) -> DataFrame:
    """Find self-referencing family links, where both foreign keys point to the same student."""
    links = open_tables(spark, source)["tb_vinculo_familiar"]
    return links.filter("fk_aluno = fk_aluno_2").select(
        "pk_vinculo", "fk_aluno", "tipo_vinculo"
    )


def _row_identifier_exprs(table: Table) -> tuple[str, str]:
    return f"'{table.name}' AS tabela", f"{table.key} AS chave"
