"""Schema and constraint definitions for all operational tables.

Parquet enforces none of these constraints. Readers take their schemas from this module, and the
audits, loads and cascading deletes are all generated from the same definitions.
"""

from collections.abc import Container, Iterator
from dataclasses import dataclass
from enum import Enum

from ciranda.functions.identifiers import ID_PATTERN, MONTH_PATTERN, matches_pattern_sql
from ciranda.settings import MAX_AGE, MIN_AGE

MONEY = "decimal(12,2)"

# SQL literal for a ``seq`` that sorts after every record in the change feed.
MAX_LONG_SQL = f"{2**63 - 1}L"

# Tables for which the jobs generate surrogate keys on insert.
SELF_KEYED = ("tb_aluno", "tb_matricula", "tb_lista_espera")

# Allowed values of the categorical columns, in declaration order.
SEXES = ("Masculino", "Feminino")
RACES = ("Branca", "Preta", "Parda", "Amarela", "Indigena", "Nao declarada")
STUDENT_STATUSES = ("ativo", "inativo", "transferido", "concluido")
CONTACT_TYPES = ("telefone", "email")
SHIFTS = ("Manha", "Tarde")
CLASS_STATUSES = ("ativa", "encerrada")
STAFF_CONTRACT_TYPES = ("CLT", "Estatutario", "Voluntario")
STAFF_STATUSES = ("ativo", "afastado", "desligado")
WORKING_DAYS = ("Segunda", "Terca", "Quarta", "Quinta", "Sexta")
KINSHIP_TYPES = (
    "Pai",
    "Mae",
    "Avo",
    "Ava",
    "Tio",
    "Tia",
    "Padrasto",
    "Madrasta",
    "Tutor",
    "Responsavel Legal",
    "Outro",
)
FAMILY_RELATIONSHIP_TYPES = ("irmao", "gemeo", "primo", "outro")
ENROLMENT_STATUSES = ("ativa", "cancelada", "concluida")
WAITLIST_STATUSES = ("aguardando", "chamado", "matriculado", "cancelado")
ALERT_TYPES = ("Frequencia Critica", "Vulnerabilidade", "Evasao Iminente")
RISK_LEVELS = ("Baixo", "Medio", "Alto", "Critico")
ALERT_STATUSES = ("Aberto", "Em Acompanhamento", "Resolvido")
PAYROLL_STATUSES = ("pendente", "pago")
INVOICE_STATUSES = ("pendente", "paga", "vencida")


class OnDelete(Enum):
    """Referential action applied to a child row when its parent is deleted."""

    CASCADE = "cascade"
    RESTRICT = "restrict"
    SET_NULL = "set null"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``check`` is a SQL predicate; a null result counts as passing. ``differs_from`` names a column that
    must not have the same value, ``contact_kind`` the column that indicates whether this one is a phone
    number or an e-mail address, and ``parent`` the table that a foreign key references.
    """

    name: str
    type: str = "string"
    required: bool = True
    max_length: int | None = None
    labels: tuple[str, ...] = ()
    check: str | None = None
    default: str | int | bool | None = None
    is_cpf: bool = False
    differs_from: str | None = None
    contact_kind: str | None = None
    parent: str | None = None
    on_delete: OnDelete = OnDelete.RESTRICT


@dataclass(frozen=True)
class ArrayField:
    """An optional array-of-structs column. Elements have their own constraints, with ``unique`` as their unique key."""

    name: str
    fields: tuple[Field, ...]
    unique: str

    @property
    def type(self) -> str:
        return f"array<struct<{','.join(f'{field.name}:{field.type}' for field in self.fields)}>>"


@dataclass(frozen=True)
class Table:
    """An operational table definition.

    ``stacked_in`` names an extract shared with other tables, with ``origem`` as the discriminator column.
    No report uses an ``optional`` table; it is audited, counted and loaded only if present in the source.
    """

    name: str
    key: str
    fields: tuple[Field, ...]
    unique_keys: tuple[tuple[str, ...], ...]
    lists: tuple[ArrayField, ...] = ()
    stacked_in: str | None = None
    optional: bool = False

    @property
    def foreign_keys(self) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if field.parent)


def _person_id_field(name: str, is_cpf: bool = True) -> Field:
    return Field(
        name, max_length=11, check=matches_pattern_sql(name, ID_PATTERN), is_cpf=is_cpf
    )


def _positive_field(
    name: str, data_type: str = MONEY, default: int | None = None
) -> Field:
    return Field(name, data_type, check=f"{name} > 0", default=default)


def _foreign_key_field(
    name: str, parent: str, on_delete: OnDelete = OnDelete.RESTRICT, **constraints
) -> Field:
    return Field(name, "bigint", parent=parent, on_delete=on_delete, **constraints)


_MONTH_FIELD = Field(
    "mes_referencia",
    max_length=7,
    check=matches_pattern_sql("mes_referencia", MONTH_PATTERN),
)

_CONTACTS_FIELD = ArrayField(
    "contatos",
    fields=(
        Field("tipo_contato", labels=CONTACT_TYPES),
        Field("valor_contato", max_length=120, contact_kind="tipo_contato"),
        Field("principal", "boolean"),
    ),
    unique="valor_contato",
)

_SCHEDULE_FIELD = ArrayField(
    "jornada",
    fields=(
        Field("dia_semana", labels=WORKING_DAYS),
        Field("hora_entrada", "int"),
        Field("hora_saida", "int", check="entry.hora_saida > entry.hora_entrada"),
    ),
    unique="dia_semana",
)

_TABLE_DEFINITIONS = (
    Table(
        "tb_aluno",
        key="pk_aluno",
        fields=(
            Field("nome_aluno", max_length=60),
            _person_id_field("nis_aluno", is_cpf=False),
            _person_id_field("cpf_aluno"),
            Field("sexo", labels=SEXES),
            Field("data_nascimento", "date"),
            Field("raca_cor", labels=RACES, default="Nao declarada"),
            Field("situacao_aluno", labels=STUDENT_STATUSES, default="ativo"),
        ),
        unique_keys=(("nis_aluno",), ("cpf_aluno",)),
    ),
    Table(
        "tb_responsavel",
        key="pk_responsavel",
        fields=(
            _person_id_field("cpf_responsavel"),
            Field("nome_responsavel", max_length=120),
        ),
        unique_keys=(("cpf_responsavel",),),
        lists=(_CONTACTS_FIELD,),
    ),
    Table(
        "tb_turma",
        key="pk_turma",
        fields=(
            Field("id_unidade", "bigint"),
            Field("nome_turma", max_length=50),
            Field("turno", labels=SHIFTS),
            Field(
                "faixa_etaria_inicio", "int", check=f"faixa_etaria_inicio >= {MIN_AGE}"
            ),
            Field("faixa_etaria_fim", "int", check=f"faixa_etaria_fim <= {MAX_AGE}"),
            _positive_field("capacidade_max", "int", default=40),
            Field("ano_letivo", "int"),
            Field("status_turma", labels=CLASS_STATUSES, default="ativa"),
        ),
        unique_keys=(("nome_turma", "ano_letivo"),),
    ),
    Table(
        "tb_funcionario",
        key="pk_funcionario",
        fields=(
            Field("id_unidade", "bigint"),
            _person_id_field("cpf_funcionario"),
            Field("nome_funcionario", max_length=50),
            Field("nome_cargo", max_length=30),
            Field("data_admissao", "date"),
            Field("tipo_vinculo", labels=STAFF_CONTRACT_TYPES, default="CLT"),
            _positive_field("salario"),
            _positive_field("carga_horaria_semanal", "int"),
            Field("status_funcionario", labels=STAFF_STATUSES, default="ativo"),
        ),
        unique_keys=(("cpf_funcionario",),),
        lists=(_CONTACTS_FIELD, _SCHEDULE_FIELD),
    ),
    Table(
        "tb_aluno_responsavel",
        key="pk_vinculo",
        fields=(
            _foreign_key_field("fk_aluno", "tb_aluno", OnDelete.CASCADE),
            _foreign_key_field("fk_responsavel", "tb_responsavel"),
            Field("parentesco", labels=KINSHIP_TYPES),
            Field("responsavel_legal", "boolean", default=False),
        ),
        unique_keys=(("fk_aluno", "fk_responsavel"),),
        stacked_in="tb_vinculo",
    ),
    Table(
        "tb_vinculo_familiar",
        key="pk_vinculo",
        fields=(
            _foreign_key_field("fk_aluno", "tb_aluno", OnDelete.CASCADE),
            _foreign_key_field(
                "fk_aluno_2", "tb_aluno", OnDelete.CASCADE, differs_from="fk_aluno"
            ),
            Field("tipo_vinculo", labels=FAMILY_RELATIONSHIP_TYPES, default="irmao"),
        ),
        unique_keys=(("fk_aluno", "fk_aluno_2"),),
        stacked_in="tb_vinculo",
    ),
    Table(
        "tb_professor_turma",
        key="pk_vinculo",
        fields=(
            _foreign_key_field("fk_funcionario", "tb_funcionario"),
            _foreign_key_field("fk_turma", "tb_turma"),
        ),
        unique_keys=(("fk_funcionario", "fk_turma"),),
        stacked_in="tb_vinculo",
    ),
    Table(
        "tb_matricula",
        key="pk_matricula",
        fields=(
            _foreign_key_field("fk_aluno", "tb_aluno", OnDelete.CASCADE),
            _foreign_key_field("fk_turma", "tb_turma"),
            Field("data_matricula", "date"),
            Field("situacao_matricula", labels=ENROLMENT_STATUSES, default="ativa"),
            Field("data_encerramento", "date", required=False),
        ),
        unique_keys=(("fk_aluno", "fk_turma", "data_matricula"),),
    ),
    Table(
        "tb_lista_espera",
        key="pk_lista_espera",
        fields=(
            _foreign_key_field("fk_aluno", "tb_aluno", OnDelete.CASCADE),
            _foreign_key_field("fk_turma", "tb_turma", OnDelete.CASCADE),
            Field("data_solicitacao", "date"),
            Field("status_espera", labels=WAITLIST_STATUSES, default="aguardando"),
            Field("data_chamada", "date", required=False),
        ),
        unique_keys=(("fk_aluno", "fk_turma"),),
    ),
    Table(
        "tb_frequencia",
        key="pk_frequencia",
        fields=(
            _foreign_key_field("fk_matricula", "tb_matricula", OnDelete.CASCADE),
            _foreign_key_field(
                "fk_repasse", "tb_repasse", OnDelete.SET_NULL, required=False
            ),
            Field("data_aula", "date"),
            Field("presente", "boolean", default=True),
            Field("motivo_falta", required=False, max_length=100),
        ),
        unique_keys=(("fk_matricula", "data_aula"),),
    ),
    Table(
        "tb_alerta",
        key="pk_alerta",
        fields=(
            _foreign_key_field("fk_aluno", "tb_aluno"),
            _foreign_key_field("fk_funcionario", "tb_funcionario"),
            Field("tipo_alerta", labels=ALERT_TYPES),
            Field("nivel_risco", labels=RISK_LEVELS, default="Medio"),
            Field("descricao_alerta", max_length=200),
            Field("data_alerta", "date"),
            Field("status_alerta", labels=ALERT_STATUSES, default="Aberto"),
            Field("data_resolucao", "date", required=False),
        ),
        unique_keys=(("fk_aluno", "tipo_alerta", "data_alerta"),),
    ),
    Table(
        "tb_repasse",
        key="pk_repasse",
        fields=(
            Field("nome_programa", max_length=50),
            Field("data_repasse", "date"),
            _positive_field("valor_repasse"),
            _MONTH_FIELD,
            Field("descricao", required=False, max_length=200),
        ),
        unique_keys=(("nome_programa", "mes_referencia"),),
    ),
    Table(
        "tb_gasto",
        key="pk_despesa",
        fields=(
            Field("data_despesa", "date"),
            _positive_field("valor"),
            _foreign_key_field("fk_repasse", "tb_repasse"),
            Field("nome_categoria", max_length=60),
            Field("descricao", required=False, max_length=200),
            Field("nota_fiscal", required=False, max_length=50),
        ),
        unique_keys=(("fk_repasse", "nota_fiscal"),),
        stacked_in="tb_despesa",
    ),
    Table(
        "tb_pagamento_funcionario",
        key="pk_despesa",
        fields=(
            Field("data_despesa", "date"),
            _positive_field("valor"),
            _foreign_key_field("fk_funcionario", "tb_funcionario"),
            _foreign_key_field("fk_repasse", "tb_repasse"),
            _MONTH_FIELD,
            Field("situacao", labels=PAYROLL_STATUSES, default="pendente"),
        ),
        unique_keys=(("fk_funcionario", "mes_referencia"),),
        stacked_in="tb_despesa",
    ),
    Table(
        "tb_fatura",
        key="pk_despesa",
        fields=(
            Field("data_despesa", "date"),
            _positive_field("valor"),
            Field("nome_categoria", max_length=60),
            Field("descricao", max_length=200),
            Field("situacao", labels=INVOICE_STATUSES, default="pendente"),
        ),
        unique_keys=(("nome_categoria", "descricao", "data_despesa"),),
        stacked_in="tb_despesa",
    ),
    Table(
        "tb_conta",
        key="pk_conta",
        fields=(
            Field("nome_conta", max_length=50),
            Field("banco", max_length=60),
            Field("agencia", max_length=10),
            Field("numero_conta", max_length=20),
            Field("saldo", MONEY, check="saldo >= 0", default=0),
        ),
        unique_keys=(("numero_conta",),),
        optional=True,
    ),
    Table(
        "tb_pagamento_fatura",
        key="pk_pagamento_fatura",
        fields=(
            _foreign_key_field("fk_fatura", "tb_fatura"),
            _foreign_key_field("fk_conta", "tb_conta"),
            Field("data_pagamento", "date"),
            _positive_field("valor_pago"),
        ),
        unique_keys=(("fk_fatura",),),
        optional=True,
    ),
    Table(
        "tb_registro_ponto",
        key="pk_registro_ponto",
        fields=(
            _foreign_key_field("fk_funcionario", "tb_funcionario", OnDelete.CASCADE),
            Field("data_registro", "date"),
            Field("hora_entrada", "int"),
            Field("hora_saida", "int", required=False),
        ),
        unique_keys=(("fk_funcionario", "data_registro"),),
        optional=True,
    ),
    Table(
        "tb_cargo",
        key="pk_cargo",
        fields=(
            Field("nome_cargo", max_length=30),
            Field("descricao_cargo", required=False, max_length=200),
            _positive_field("carga_horaria_padrao", "int"),
        ),
        unique_keys=(("nome_cargo",),),
        optional=True,
    ),
    Table(
        "tb_programa_social",
        key="pk_programa",
        fields=(
            Field("nome_programa", max_length=50),
            Field("descricao", required=False, max_length=200),
        ),
        unique_keys=(("nome_programa",),),
        optional=True,
    ),
    Table(
        "tb_categoria_gastos",
        key="pk_categoria",
        fields=(
            Field("nome_categoria", max_length=60),
            Field("descricao", required=False, max_length=150),
        ),
        unique_keys=(("nome_categoria",),),
        optional=True,
    ),
)

TABLES = {table.name: table for table in _TABLE_DEFINITIONS}

# Changes that have been received but not yet applied to the tables.
CHANGE_FEED = "tb_alteracao"

# Attendance is the only table whose rows may be redelivered, as exact duplicates.
REDELIVERED_TABLES = frozenset({"tb_frequencia"})


def _get_extract_columns(table: Table) -> dict[str, str]:
    column_types = {
        column.name: column.type for column in (*table.fields, *table.lists)
    }
    return {table.key: "bigint", **column_types, "data_criacao": "timestamp_ntz"}


# Column names and types of each extract.
EXTRACTS = {
    **{
        table.name: _get_extract_columns(table)
        for table in _TABLE_DEFINITIONS
        if not table.stacked_in
    },
    "tb_vinculo": {
        "pk_vinculo": "bigint",
        "origem": "string",
        "fk_aluno": "bigint",
        "fk_responsavel": "bigint",
        "parentesco": "string",
        "responsavel_legal": "boolean",
        "fk_aluno_2": "bigint",
        "tipo_vinculo": "string",
        "fk_funcionario": "bigint",
        "fk_turma": "bigint",
        "data_criacao": "timestamp_ntz",
    },
    "tb_despesa": {
        "pk_despesa": "bigint",
        "origem": "string",
        "data_despesa": "date",
        "valor": MONEY,
        "fk_repasse": "bigint",
        "fk_funcionario": "bigint",
        "nome_categoria": "string",
        "mes_referencia": "string",
        "situacao": "string",
        "descricao": "string",
        "nota_fiscal": "string",
        "data_criacao": "timestamp_ntz",
    },
    CHANGE_FEED: {
        "seq": "bigint",
        "recebido_em": "timestamp_ntz",
        "operacao": "string",
        "fk_aluno": "bigint",
        "fk_turma": "bigint",
        "fk_matricula": "bigint",
        "fk_despesa": "bigint",
        "fk_repasse": "bigint",
        "nova_chave": "bigint",
        "data_informada": "date",
        "situacao": "string",
        "valor": MONEY,
        "da_fila": "boolean",
        "dados": "string",
    },
}


def get_extract_schema(extract: str) -> str:
    """Return the extract's schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in EXTRACTS[extract].items()
    )


def get_declared_tables(available_tables: Container[str]) -> list[Table]:
    """Return all required tables, plus the optional ones named in ``available_tables``."""
    return [
        table
        for table in _TABLE_DEFINITIONS
        if not table.optional or table.name in available_tables
    ]


def get_referencing_keys(
    parent: str, available_tables: Container[str]
) -> Iterator[tuple[Table, Field]]:
    """Yield ``(table, field)`` for each foreign key that references ``parent``."""
    for table in get_declared_tables(available_tables):
        yield from (
            (table, field) for field in table.foreign_keys if field.parent == parent
        )
