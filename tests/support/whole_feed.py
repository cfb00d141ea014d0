"""Reference model that applies the full change feed sequentially to in-memory copies of all tables."""

from itertools import count

from tests.support.extracts import read_rows
from tests.support.models import ReferenceModel

# All foreign key columns that reference a student, by table.
STUDENT_COLUMNS = {
    "tb_aluno_responsavel": ["fk_aluno"],
    "tb_vinculo_familiar": ["fk_aluno", "fk_aluno_2"],
    "tb_matricula": ["fk_aluno"],
    "tb_lista_espera": ["fk_aluno"],
    "tb_alerta": ["fk_aluno"],
}
SPENDING_TABLE_BY_OPERATION = {
    "corrigir_gasto": "tb_gasto",
    "corrigir_pagamento": "tb_pagamento_funcionario",
}


class FullFeedModel(ReferenceModel):
    def __init__(self, source: str, *limits: int):
        super().__init__(source, *limits)
        for table in {
            *STUDENT_COLUMNS,
            *SPENDING_TABLE_BY_OPERATION.values(),
            "tb_frequencia",
            "tb_repasse",
        } - self.tables.keys():
            self.tables[table] = dict(enumerate(read_rows(source, table)))
        self.writes = {row["seq"]: row for row in read_rows(source, "tb_alteracao")}

        def make_key_sequence(keys: dict, *references: tuple[dict, str]) -> count:
            ids = [
                *keys,
                *(
                    row[column]
                    for rows, column in references
                    for row in rows.values()
                    if row[column] is not None
                ),
            ]
            return count(max(ids, default=0) + 1)

        student_references = [
            (self.tables[table], column)
            for table, columns in STUDENT_COLUMNS.items()
            for column in columns
        ]
        self.fresh = {
            "tb_aluno": make_key_sequence(
                self.students,
                *student_references,
                (self.writes, "fk_aluno"),
                (self.writes, "nova_chave"),
            ),
            "tb_matricula": make_key_sequence(
                self.enrolments,
                (self.tables["tb_frequencia"], "fk_matricula"),
                (self.writes, "fk_matricula"),
            ),
            "tb_lista_espera": make_key_sequence(self.entries),
        }
        self.created = None

    def apply_all(self) -> list[tuple]:
        """Apply all changes in order and return each one's ``seq``, operation, outcome and generated key."""
        outcomes = []
        for seq, change in sorted(self.writes.items()):
            self.created = None
            outcomes.append(
                (seq, change["operacao"], self._apply(change), self.created)
            )
        return outcomes

    def _apply(self, change: dict) -> str:
        match change["operacao"]:
            case "inserir_aluno":
                return self.register(change)[0]
            case "matricular":
                return self.enrol(change)
            case "enfileirar":
                return self.enqueue(change)
            case "encerrar" if change["fk_matricula"] in self.enrolments:
                return (self.close(change) or ["ignorado"])[-1]
            case "alterar_situacao" | "alterar_nascimento" if (
                change["fk_aluno"] in self.students
            ):
                return "aceita" if self.update(change)[1] else "recusada"
            case "excluir_aluno" if change["fk_aluno"] in self.students:
                return self._delete_student(change["fk_aluno"])
            case "trocar_chave" if change["fk_aluno"] in self.students:
                return self._rekey(change["fk_aluno"], change["nova_chave"])
            case "excluir_repasse":
                return self._delete_transfer(change["fk_repasse"])
            case "corrigir_gasto" | "corrigir_pagamento":
                return self._correct(change)
        return "ignorado"

    def _fresh_key(self, table: str) -> int:
        self.created = next(self.fresh[table])
        return self.created

    def _naming(self, table: str, column: str, key: int | None) -> dict:
        return {
            row_id: row
            for row_id, row in self.tables[table].items()
            if key is not None and row[column] == key
        }

    def _remove(self, table: str, column: str, key: int) -> None:
        for row_id in self._naming(table, column, key):
            del self.tables[table][row_id]

    def _delete_student(self, student_id: int) -> str:
        if self._naming("tb_alerta", "fk_aluno", student_id):
            return "bloqueado"
        for enrolment_id in self._naming("tb_matricula", "fk_aluno", student_id):
            self._remove("tb_frequencia", "fk_matricula", enrolment_id)
        for table, columns in STUDENT_COLUMNS.items():
            for column in columns:
                self._remove(table, column, student_id)
        del self.students[student_id]
        return "excluido"

    def _rekey(self, old_key: int, new_key: int | None) -> str:
        if new_key is None or new_key in self.students:
            return "recusada"
        self.students[new_key] = self.students.pop(old_key) | {"pk_aluno": new_key}
        for table, columns in STUDENT_COLUMNS.items():
            for column in columns:
                for row in self._naming(table, column, old_key).values():
                    row[column] = new_key
        return "aceita"

    def _delete_transfer(self, transfer_id: int | None) -> str:
        if not self._naming("tb_repasse", "pk_repasse", transfer_id):
            return "ignorado"
        if any(
            self._naming(table, "fk_repasse", transfer_id)
            for table in SPENDING_TABLE_BY_OPERATION.values()
        ):
            return "bloqueado"
        self._remove("tb_repasse", "pk_repasse", transfer_id)
        for row in self._naming("tb_frequencia", "fk_repasse", transfer_id).values():
            row["fk_repasse"] = None
        return "excluido"

    def _correct(self, change: dict) -> str:
        rows = self._naming(
            SPENDING_TABLE_BY_OPERATION[change["operacao"]],
            "pk_despesa",
            change["fk_despesa"],
        )
        if not rows:
            return "ignorado"
        if change["valor"] is None or change["valor"] <= 0:
            return "recusada"
        for row in rows.values():
            row.update(
                valor=change["valor"],
                data_despesa=change["data_informada"] or row["data_despesa"],
            )
        return "aceita"
