"""Naive reference implementation of the order-dependent rules, recomputing all counts for each row."""

import json
import re
from datetime import date, datetime, time

from ciranda.settings import CENTRE_LIMIT, QUEUE_LIMIT, RUN_DATE
from ciranda.sources.catalog import CHANGE_FEED
from tests.support.extracts import read_rows, make_valid_cpf
from tests.support.rules import RULES

LOAD_TIME = datetime.combine(RUN_DATE, time())

_CHECKS = {
    **dict.fromkeys(
        ["nis_aluno", "cpf_aluno", "cpf_responsavel", "cpf_funcionario"],
        lambda text: re.fullmatch("[0-9]{11}", text),
    ),
    **dict.fromkeys(
        [
            "capacidade_max",
            "salario",
            "carga_horaria_semanal",
            "valor_repasse",
            "valor",
        ],
        lambda n: n > 0,
    ),
    "mes_referencia": lambda text: re.fullmatch("[0-9]{4}-[0-9]{2}", text),
    "faixa_etaria_inicio": lambda age: age >= 8,
    "faixa_etaria_fim": lambda age: age <= 14,
}


def calculate_age(birth_date: date, as_of: date = RUN_DATE) -> int:
    if birth_date > as_of:
        return -calculate_age(as_of, birth_date)
    return (
        as_of.year
        - birth_date.year
        - ((as_of.month, as_of.day) < (birth_date.month, birth_date.day))
    )


def is_valid_cpf(cpf: str) -> bool:
    well_formed = (
        bool(re.fullmatch("[0-9]{11}", cpf))
        and len(set(cpf)) > 1
        and cpf != "12345678909"
    )
    return well_formed and cpf == make_valid_cpf(int(cpf[:9]))


def violates_field_rule(table: str, row: dict) -> bool:
    for column, rule in RULES[table].columns.items():
        value = row.get(column)
        if value is None:
            if column not in RULES[table].optional:
                return True
        elif (
            (isinstance(rule, set) and value not in rule)
            or (isinstance(rule, int) and len(value) > rule)
            or (column in _CHECKS and not _CHECKS[column](value))
        ):
            return True
    return False


def compute_load_outcomes(source: str) -> dict[str, dict[int, str]]:
    """Return the outcome of every row, by table and key, when the extracts are loaded into an empty store."""
    outcomes: dict[str, dict[int, str]] = {}

    def load_table(table: str) -> dict[int, str]:
        if table in outcomes:
            return outcomes[table]
        rules = RULES[table]
        table_outcomes = {}
        seen_unique_keys = set()
        for key, row in sorted(
            {row[rules.key]: row for row in read_rows(source, table)}.items()
        ):
            unique_keys = {
                (columns, *(row[column] for column in columns.split()))
                for columns in rules.unique
            }
            unique_keys = {
                unique_key for unique_key in unique_keys if None not in unique_key
            }
            if (
                violates_field_rule(table, row)
                or any(
                    not is_valid_cpf(value)
                    for column, value in row.items()
                    if column.startswith("cpf_")
                )
                or (
                    table == "tb_vinculo_familiar"
                    and row["fk_aluno"] == row["fk_aluno_2"]
                )
            ):
                table_outcomes[key] = "invalida"
            elif any(
                row[column] is not None
                and load_table(parent).get(row[column]) != "carregada"
                for column, parent in rules.columns.items()
                if isinstance(parent, str)
            ):
                table_outcomes[key] = "orfa"
            elif unique_keys & seen_unique_keys:
                table_outcomes[key] = "repetida"
            else:
                table_outcomes[key] = "carregada"
                seen_unique_keys |= unique_keys
        return outcomes.setdefault(table, table_outcomes)

    return {table: load_table(table) for table in RULES}


class ReferenceModel:
    """In-memory model of the stored tables that applies feed changes sequentially."""

    def __init__(
        self,
        source: str,
        centre_limit: int = CENTRE_LIMIT,
        queue_limit: int = QUEUE_LIMIT,
    ):
        def read_rows_by_key(table: str) -> dict[int, dict]:
            return {row[RULES[table].key]: row for row in read_rows(source, table)}

        self.source = source
        self.centre_limit = centre_limit
        self.queue_limit = queue_limit
        self.students = read_rows_by_key("tb_aluno")
        self.classes = read_rows_by_key("tb_turma")
        self.staff = read_rows_by_key("tb_funcionario")
        self.enrolments = read_rows_by_key("tb_matricula")
        self.entries = read_rows_by_key("tb_lista_espera")
        self.tables = {
            "tb_aluno": self.students,
            "tb_matricula": self.enrolments,
            "tb_lista_espera": self.entries,
        }
        # The feed cannot know newly generated keys, so a closure can only reference a pre-existing enrolment.
        self.closable = dict(self.enrolments)

    def apply(self, *operations: str) -> dict:
        """Apply the changes for the given operations in order and return the outcome of each ``seq``."""
        handlers = {
            "matricular": self.enrol,
            "encerrar": self.close,
            "enfileirar": self.enqueue,
            "inserir_aluno": self.register,
            "alterar_situacao": self.update,
            "alterar_nascimento": self.update,
        }
        changes = {
            row["seq"]: row
            for row in read_rows(self.source, CHANGE_FEED)
            if row["operacao"] in operations
        }
        return {
            seq: handlers[change["operacao"]](change)
            for seq, change in sorted(changes.items())
        }

    def enrol(self, change: dict) -> str:
        student_id, class_id, enrolment_date, status = (
            change[column]
            for column in ("fk_aluno", "fk_turma", "data_informada", "situacao")
        )
        if self._incomplete(change) or status not in (
            "ativa",
            "cancelada",
            "concluida",
        ):
            return "invalido"
        if status == "ativa":
            if rejection_reason := self._obstacle(student_id, class_id):
                return rejection_reason
            if not change["da_fila"] and any(
                entry["fk_turma"] == class_id for entry in self._waiting()
            ):
                return "fila"
        if any(
            (row["fk_aluno"], row["fk_turma"], row["data_matricula"])
            == (student_id, class_id, enrolment_date)
            for row in self.enrolments.values()
        ):
            return "repetida"
        self._insert("tb_matricula", student_id, class_id, enrolment_date, status, None)
        return "aceita"

    def close(self, change: dict) -> tuple | None:
        """Close an enrolment and return (enrolment, queue head, target class, outcome), or None if ignored."""
        enrolment = self.closable.get(change["fk_matricula"])
        if (
            not enrolment
            or enrolment["situacao_matricula"] != "ativa"
            or enrolment["fk_turma"] not in self.classes
        ):
            return None
        if change["situacao"] not in ("cancelada", "concluida"):
            return None
        enrolment.update(
            situacao_matricula=change["situacao"],
            data_encerramento=change["data_informada"],
        )
        class_id = enrolment["fk_turma"]
        queue = [
            row
            for row in self._waiting()
            if row["fk_turma"] == class_id and row["fk_aluno"] in self.students
        ]
        if not queue:
            return change["fk_matricula"], None, None, "fila_vazia"
        head = max(
            queue, key=lambda row: (row["data_solicitacao"], row["pk_lista_espera"])
        )
        student_id = head["fk_aluno"]
        target_class_id = self._destination(student_id, self._centre(class_id))
        if target_class_id is None:
            outcome = "cancelado"
            self.students[student_id]["situacao_aluno"] = "concluido"
        elif self._obstacle(student_id, target_class_id):
            outcome = "bloqueado"
        else:
            outcome = "matriculado"
            self._insert(
                "tb_matricula", student_id, target_class_id, RUN_DATE, "ativa", None
            )
        if outcome != "bloqueado":
            head.update(status_espera=outcome, data_chamada=RUN_DATE)
        return change["fk_matricula"], head["pk_lista_espera"], target_class_id, outcome

    def apply_interleaved(self) -> dict[int, str]:
        """Apply enrolment requests and closures in feed order and return only the outcome labels."""
        outcomes = self.apply("matricular", "encerrar")
        return {
            seq: result[-1] if isinstance(result, tuple) else result or "ignorado"
            for seq, result in outcomes.items()
        }

    def age_out_and_refill(self) -> list[tuple]:
        aged_out_ids = {
            key
            for key, row in self.students.items()
            if calculate_age(row["data_nascimento"]) >= 14
        }
        for key in aged_out_ids:
            if self.students[key]["situacao_aluno"] == "ativo":
                self.students[key]["situacao_aluno"] = "concluido"
        enrolment_ids = sorted(
            key
            for key, row in self.enrolments.items()
            if row["fk_aluno"] in aged_out_ids
        )
        closures = (
            {"fk_matricula": key, "situacao": "concluida", "data_informada": RUN_DATE}
            for key in enrolment_ids
        )
        return [result for result in map(self.close, closures) if result]

    def enqueue(self, change: dict) -> str:
        student_id = change["fk_aluno"]
        class_id = change["fk_turma"]
        status = change["situacao"]
        if self._incomplete(change) or status not in (
            "aguardando",
            "chamado",
            "matriculado",
            "cancelado",
        ):
            return "invalido"
        queue_size = sum(
            self._centre(entry["fk_turma"]) == self._centre(class_id)
            for entry in self._waiting()
        )
        if status == "aguardando" and queue_size >= self.queue_limit:
            return "fila_cheia"
        if any(
            (entry["fk_aluno"], entry["fk_turma"]) == (student_id, class_id)
            for entry in self.entries.values()
        ):
            return "repetida"
        self._insert(
            "tb_lista_espera",
            student_id,
            class_id,
            change["data_informada"],
            status,
            None,
        )
        return "aceita"

    def register(self, change: dict) -> tuple[str, int | None]:
        try:
            form = json.loads(change["dados"] or "", parse_int=str)
        except ValueError:
            form = None
        if not isinstance(form, dict):
            return "ilegivel", None
        row = {"raca_cor": "Nao declarada", "situacao_aluno": "ativo"} | form
        try:
            (birth_date,) = re.findall(
                r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\Z", row.get("data_nascimento") or ""
            )
            row["data_nascimento"] = date.fromisoformat(birth_date)
        except ValueError:
            return "campo", None
        if violates_field_rule("tb_aluno", row):
            return "campo", None
        if not is_valid_cpf(row["cpf_aluno"]):
            return "cpf", None
        if not 8 <= calculate_age(row["data_nascimento"]) <= 14:
            return "idade", None
        if any(
            row[column] == existing[column]
            for existing in self.students.values()
            for column in ("nis_aluno", "cpf_aluno")
        ):
            return "repetido", None
        return "inserido", self._insert(
            "tb_aluno", *(row[column] for column in RULES["tb_aluno"].columns)
        )

    def update(self, change: dict) -> tuple[int, bool] | None:
        """Apply a student update if valid and return (student ID, accepted), or None if the student is unknown."""
        student = self.students.get(change["fk_aluno"])
        if not student:
            return None
        if change["operacao"] == "alterar_situacao":
            column = "situacao_aluno"
            value = change["situacao"]
            allowed = value in ("ativo", "inativo", "transferido", "concluido")
        else:
            column = "data_nascimento"
            value = change["data_informada"]
            allowed = value is not None and (
                value == student[column] or 8 <= calculate_age(value) <= 14
            )
        if accepted := allowed and is_valid_cpf(student["cpf_aluno"]):
            student[column] = value
        return change["fk_aluno"], accepted

    def _incomplete(self, change: dict) -> bool:
        references_exist = (
            change["fk_aluno"] in self.students and change["fk_turma"] in self.classes
        )
        return not references_exist or change["data_informada"] is None

    def _waiting(self) -> list[dict]:
        return [
            entry
            for entry in self.entries.values()
            if entry["status_espera"] == "aguardando"
        ]

    def _centre(self, class_id: int) -> int | None:
        return (
            self.classes[class_id]["id_unidade"] if class_id in self.classes else None
        )

    def _obstacle(self, student_id: int, class_id: int) -> str | None:
        active_enrolments = [
            row
            for row in self.enrolments.values()
            if row["situacao_matricula"] == "ativa"
        ]
        target_class = self.classes[class_id]
        centre_id = self._centre(class_id)
        start = target_class["faixa_etaria_inicio"]
        end = target_class["faixa_etaria_fim"]
        if any(row["fk_aluno"] == student_id for row in active_enrolments):
            return "ja_ativa"
        if calculate_age(self.students[student_id]["data_nascimento"]) not in range(
            start, 15 if end == 14 else end
        ):
            return "idade"
        if (
            sum(row["fk_turma"] == class_id for row in active_enrolments)
            >= target_class["capacidade_max"]
        ):
            return "turma_cheia"
        staff_count = sum(
            (row["id_unidade"], row["status_funcionario"]) == (centre_id, "ativo")
            for row in self.staff.values()
        )
        if (
            staff_count
            + sum(
                self._centre(row["fk_turma"]) == centre_id for row in active_enrolments
            )
            >= self.centre_limit
        ):
            return "limite"
        return None

    def _destination(self, student_id: int, centre_id: int) -> int | None:
        age_bands = {
            8: (8, 10),
            9: (8, 10),
            10: (10, 12),
            11: (10, 12),
            12: (12, 14),
            13: (12, 14),
            14: (12, 14),
        }
        criteria = (
            centre_id,
            "ativa",
            age_bands.get(calculate_age(self.students[student_id]["data_nascimento"])),
        )
        eligible_class_ids = (
            key
            for key, row in self.classes.items()
            if (
                row["id_unidade"],
                row["status_turma"],
                (row["faixa_etaria_inicio"], row["faixa_etaria_fim"]),
            )
            == criteria
        )
        return min(eligible_class_ids, default=None)

    def _fresh_key(self, table: str) -> int:
        return max(self.tables[table], default=0) + 1

    def _insert(self, table: str, *values) -> int:
        rules = RULES[table]
        rows = self.tables[table]
        key = self._fresh_key(table)
        fields = dict(zip(rules.columns, values, strict=True))
        rows[key] = {rules.key: key, **fields, "data_criacao": LOAD_TIME}
        return key
