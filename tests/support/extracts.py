"""Build small test extracts row by row. All people, IDs and contact details are synthetic."""

import os
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ciranda.settings import RUN_DATE
from ciranda.sources.catalog import EXTRACTS, CHANGE_FEED, MONEY, TABLES

REQUIRED_TABLES = {name: table for name, table in TABLES.items() if not table.optional}
REQUIRED_EXTRACTS = [
    name for name in EXTRACTS if name in REQUIRED_TABLES or name not in TABLES
]

_SCALAR_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(12, 2),
}
_TYPES = _SCALAR_TYPES | {
    array_column.type: pa.list_(
        pa.struct(
            [(field.name, _SCALAR_TYPES[field.type]) for field in array_column.fields]
        )
    )
    for table in TABLES.values()
    for array_column in table.lists
}


def make_valid_cpf(number: int) -> str:
    """Return the valid CPF whose first nine digits are ``number``."""
    digits = [int(digit) for digit in f"{number:09d}"]
    for _ in range(2):
        remainder = (
            sum(
                weight * digit for weight, digit in enumerate(reversed(digits), start=2)
            )
            % 11
        )
        digits.append(0 if remainder < 2 else 11 - remainder)
    return "".join(map(str, digits))


def birth_date_for_age(age: int) -> date:
    """Return a birth date that gives this age on the default run date."""
    return date(RUN_DATE.year - age, 3, 15)


def make_contact(
    contact_type: str | None, value: str | None, primary: bool | None = True
) -> dict:
    return {"tipo_contato": contact_type, "valor_contato": value, "principal": primary}


def make_shift(
    day: str | None, start_hour: int | None = 8, end_hour: int | None = 17
) -> dict:
    start, end = (hour and hour * 3600 for hour in (start_hour, end_hour))
    return {"dia_semana": day, "hora_entrada": start, "hora_saida": end}


def _make_valid_row(table: str, key: int) -> dict:
    """Return values that pass all validation rules, assuming parent rows with key 1 exist."""
    cpf = make_valid_cpf(1000 + abs(key) % 10**8)
    day = date(2025, 3, 10)
    return {
        "tb_aluno": dict(
            nome_aluno=f"Student {key}",
            nis_aluno=f"{abs(key) % 10**11:011d}",
            cpf_aluno=cpf,
            sexo="Feminino",
            data_nascimento=birth_date_for_age(9),
            raca_cor="Parda",
            situacao_aluno="ativo",
        ),
        "tb_responsavel": dict(cpf_responsavel=cpf, nome_responsavel=f"Guardian {key}"),
        "tb_turma": dict(
            id_unidade=1,
            nome_turma=f"Turma {key}",
            turno="Manha",
            faixa_etaria_inicio=8,
            faixa_etaria_fim=10,
            capacidade_max=20,
            ano_letivo=2025,
            status_turma="ativa",
        ),
        "tb_funcionario": dict(
            id_unidade=1,
            cpf_funcionario=cpf,
            nome_funcionario=f"Staff {key}",
            nome_cargo="Professora",
            data_admissao=date(2024, 1, 1),
            tipo_vinculo="CLT",
            salario=3200,
            carga_horaria_semanal=40,
            status_funcionario="ativo",
        ),
        "tb_aluno_responsavel": dict(
            fk_aluno=1, fk_responsavel=1, parentesco="Mae", responsavel_legal=True
        ),
        "tb_vinculo_familiar": dict(fk_aluno=1, fk_aluno_2=2, tipo_vinculo="irmao"),
        "tb_professor_turma": dict(fk_funcionario=1, fk_turma=1),
        "tb_matricula": dict(
            fk_aluno=1,
            fk_turma=1,
            data_matricula=date(2025, 2, 1),
            situacao_matricula="ativa",
        ),
        "tb_lista_espera": dict(
            fk_aluno=1, fk_turma=1, data_solicitacao=day, status_espera="aguardando"
        ),
        "tb_frequencia": dict(fk_matricula=1, data_aula=day, presente=True),
        "tb_alerta": dict(
            fk_aluno=1,
            fk_funcionario=1,
            tipo_alerta="Frequencia Critica",
            nivel_risco="Alto",
            descricao_alerta="Often absent",
            data_alerta=day,
            status_alerta="Aberto",
        ),
        "tb_repasse": dict(
            nome_programa=f"Programme {key}",
            data_repasse=day,
            valor_repasse=18000,
            mes_referencia="2025-03",
        ),
        "tb_gasto": dict(
            data_despesa=day, valor=100, fk_repasse=1, nome_categoria="Food"
        ),
        "tb_pagamento_funcionario": dict(
            data_despesa=day,
            valor=3200,
            fk_funcionario=1,
            fk_repasse=1,
            mes_referencia="2025-03",
            situacao="pago",
        ),
        "tb_fatura": dict(
            data_despesa=day,
            valor=450,
            nome_categoria="Power",
            descricao=f"Bill {key}",
            situacao="paga",
        ),
        "tb_conta": dict(
            nome_conta="Main",
            banco="Example Bank",
            agencia="0",
            numero_conta=str(key),
            saldo=0,
        ),
        "tb_pagamento_fatura": dict(
            fk_fatura=1, fk_conta=1, data_pagamento=day, valor_pago=450
        ),
        "tb_registro_ponto": dict(
            fk_funcionario=1, data_registro=day, hora_entrada=8 * 3600
        ),
        "tb_cargo": dict(nome_cargo=f"Role {key}", carga_horaria_padrao=40),
        "tb_programa_social": dict(nome_programa=f"Programme {key}"),
    }[table]


class ExtractsBuilder:
    """Accumulates rows per extract, which ``write`` saves as a directory of Parquet files."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.rows: dict[str, list[dict]] = {
            extract: [] for extract in REQUIRED_EXTRACTS
        }
        self._last_key = dict.fromkeys([*TABLES, CHANGE_FEED], 0)

    def add(self, table: str, key: int | None = None, **values) -> int:
        """Add a row of valid defaults overridden by ``values`` and return its key, auto-incremented if omitted."""
        key = self._take_key(table, key)
        table_spec = TABLES[table]
        base_fields = {table_spec.key: key, "data_criacao": datetime(2025, 1, 10)}
        if table_spec.stacked_in:
            base_fields["origem"] = table
        self._append(
            table_spec.stacked_in or table,
            base_fields | _make_valid_row(table, key) | values,
        )
        return key

    def feed(self, operation: str, seq: int | None = None, **values) -> int:
        """Add a pending write to the change feed and return its ``seq``."""
        seq = self._take_key(CHANGE_FEED, seq)
        self._append(
            CHANGE_FEED,
            {"seq": seq, "recebido_em": datetime(2025, 7, 10), "operacao": operation}
            | values,
        )
        return seq

    def write(self, *, arriving: str | None = None) -> str:
        """Write all extracts and return the output path. The ``arriving`` extract starts as an empty directory."""
        self.folder.mkdir(parents=True, exist_ok=True)
        for extract, rows in self.rows.items():
            if extract == arriving:
                (self.folder / f"{extract}.parquet").mkdir(exist_ok=True)
            else:
                _write_file(self.folder / f"{extract}.parquet", extract, rows)
        return str(self.folder)

    def deliver(
        self,
        extract: str,
        rows: list[dict],
        days_old: int = 0,
        without: Sequence[str] = (),
    ) -> None:
        """Add a file to an extract's directory, with the latest modification time unless backdated by ``days_old``."""
        extract_dir = self.folder / f"{extract}.parquet"
        file_index = len(list(extract_dir.iterdir()))
        temp_path = self.folder / "delivery.draft"
        _write_file(temp_path, extract, rows, without)
        os.utime(
            temp_path, (temp_path.stat().st_mtime + file_index - days_old * 86400,) * 2
        )
        temp_path.rename(extract_dir / f"delivery-{file_index:04d}.parquet")

    def _take_key(self, table: str, key: int | None) -> int:
        key = self._last_key[table] + 1 if key is None else key
        self._last_key[table] = max(self._last_key[table], key)
        return key

    def _append(self, extract: str, values: dict) -> None:
        columns = EXTRACTS[extract]
        assert values.keys() <= columns.keys(), values.keys() - columns.keys()
        decimal_values = {
            name: Decimal(value)
            for name, value in values.items()
            if columns[name] == MONEY and value is not None
        }
        self.rows.setdefault(extract, []).append(
            dict.fromkeys(columns) | values | decimal_values
        )


def _write_file(
    path: Path, extract: str, rows: list[dict], without: Sequence[str] = ()
) -> None:
    schema = pa.schema(
        [(name, _TYPES[data_type]) for name, data_type in EXTRACTS[extract].items()]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema).drop_columns(list(without)), path)


def read_rows(source_dir: str, table: str) -> list[dict]:
    """Read the rows of an extract, or of one table within a multi-table extract."""
    extract = table if table in EXTRACTS else TABLES[table].stacked_in
    rows = pq.read_table(f"{source_dir}/{extract}.parquet").to_pylist()
    return rows if table == extract else [row for row in rows if row["origem"] == table]
