"""Small random extracts with frequent collisions and dirty data, to exercise every rule and tie-breaker.

All values, including the deliberately corrupted IDs, contacts and forms, are synthetic test data.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from ciranda.sources.catalog import CHANGE_FEED
from tests.support.extracts import (
    ExtractsBuilder,
    birth_date_for_age,
    make_contact,
    make_shift,
    make_valid_cpf,
)

# Low enough that the generated centres and queues hit these limits.
CENTRE_LIMIT = 12
QUEUE_LIMIT = 14

# Keys start above the 32-bit integer range.
_BASE = 2**33


class _Generator:
    def __init__(self, extracts: ExtractsBuilder, seed: int):
        self.add = extracts.add
        self.feed = extracts.feed
        self.random = Random(seed)
        self.keys: dict[str, list[int]] = {}

    def pick(self, *options):
        return self.random.choice(options)

    def mostly(self, typical, *edge_cases):
        return typical if self.random.random() < 0.9 else self.pick(*edge_cases)

    def key_of(self, table: str, *, nullable: bool = False) -> int | None:
        """Return a foreign key skewed towards the table's first key, or occasionally an orphan key."""
        keys = self.keys[table]
        valid_key = keys[0] if self.random.random() < 0.12 else self.random.choice(keys)
        return (
            valid_key
            if self.random.random() < 0.96
            else self.pick(-7, max(keys) + 1, *[None] * nullable)
        )

    def day(self) -> date:
        typical = date(2025, 2, 24) + timedelta(days=self.random.randrange(0, 80, 5))
        return self.mostly(
            typical,
            date(2019, 12, 31),
            date(2020, 1, 1),
            date(2030, 12, 31),
            date(2031, 1, 1),
        )

    def money(self) -> Decimal:
        return self.mostly(
            Decimal(self.random.randrange(1, 2_000_000)) / 100,
            0,
            "-0.05",
            "3000",
            "9999999999.99",
        )

    def month(self, *edge_cases) -> str | None:
        return self.mostly(
            self.pick("2025-02", "2025-03", "2025-04"),
            "",
            "03/2025",
            "2025-13",
            "2025-03\n",
            *edge_cases,
        )

    def cpf(self, cardinality: int) -> str:
        valid_cpf = make_valid_cpf(1 + self.random.randrange(cardinality))
        return self.mostly(
            valid_cpf,
            "",
            "11111111111",
            "12345678909",
            "00000000190",
            f"{valid_cpf}\n",
            "１" * 11,
        )

    def birth(self) -> date:
        edge_cases = (
            date(2011, 8, 1),
            date(2011, 8, 2),
            date(2012, 2, 29),
            date(2017, 8, 2),
            date(2027, 1, 1),
        )
        return self.mostly(birth_date_for_age(self.random.randint(8, 15)), *edge_cases)

    def contacts(self) -> list | None:
        options = (
            *[
                make_contact("telefone", "(11) 90000-0001"),
                make_contact("email", "someone@example.org", False),
            ]
            * 2,
            make_contact("telefone", "(11) 3000-0002"),
            make_contact("telefone", "(11)3000-0002"),
            make_contact("telefone", None),
            make_contact("email", "someone@example.o"),
            make_contact("email", "someone@example.org\n", None),
            make_contact("EMAIL", "x" * 121),
            None,
        )
        return self.mostly(
            self.random.choices(options, k=self.random.randrange(4)), None
        )

    def table(self, name: str, row_count: int, row_factory) -> None:
        creation_times = (
            datetime(2025, 1, 10),
            datetime(2025, 4, 1),
            datetime(2025, 6, 30, 23, 59),
            datetime(2025, 7, 11),
        )
        self.keys[name] = [
            self.add(
                name,
                _BASE + offset,
                data_criacao=self.mostly(*creation_times),
                **row_factory(),
            )
            for offset in range(row_count)
        ]

    def people(self) -> None:
        self.table(
            "tb_aluno",
            150,
            lambda: dict(
                nome_aluno=self.mostly(
                    self.pick("Ana", "ana", "Ána", "Zeca", "\U0001f600" * 60),
                    "",
                    "n" * 61,
                ),
                nis_aluno=self.mostly(f"{self.random.randrange(400):011d}", "123"),
                cpf_aluno=self.cpf(400),
                sexo=self.mostly(self.pick("Feminino", "Masculino"), "feminino"),
                data_nascimento=self.birth(),
                raca_cor=self.mostly(self.pick("Parda", "Preta", "Branca"), "Indígena"),
                situacao_aluno=self.mostly("ativo", "inativo", "ativo "),
            ),
        )
        self.table(
            "tb_responsavel",
            40,
            lambda: dict(cpf_responsavel=self.cpf(150), contatos=self.contacts()),
        )
        shifts = (
            make_shift("Segunda"),
            make_shift("Terca"),
            make_shift("Terça"),
            make_shift("Quarta", 9, 9),
            make_shift(None, None),
            None,
        )
        self.table(
            "tb_funcionario",
            18,
            lambda: dict(
                id_unidade=self.random.randint(1, 7),
                cpf_funcionario=self.cpf(80),
                nome_funcionario=self.pick("Bia", "bia", "Érica", "￮", "\U0001f600"),
                nome_cargo=self.pick(
                    "Professora", "Professora", "professora", "Cozinheira"
                ),
                tipo_vinculo=self.mostly("CLT", "Estatutario", "clt"),
                salario=self.pick(3000, 3200, self.money()),
                carga_horaria_semanal=self.mostly(self.pick(30, 40), 0, -8),
                status_funcionario=self.mostly("ativo", "afastado", "ATIVO"),
                contatos=self.contacts(),
                jornada=self.mostly(self.random.choices(shifts, k=3), None),
            ),
        )

    def schooling(self) -> None:
        def make_class_row() -> dict:
            start, end = self.mostly(
                self.pick((8, 10), (10, 12), (12, 14)), (8, 14), (7, 15)
            )
            return dict(
                id_unidade=self.random.randint(1, 6),
                nome_turma=self.mostly(
                    f"Turma {self.random.randrange(60)}",
                    "Ação",
                    "acao ",
                    "Ação",
                    " acao",
                ),
                faixa_etaria_inicio=start,
                faixa_etaria_fim=end,
                capacidade_max=self.mostly(self.random.randint(2, 6), 0, 60),
                status_turma=self.mostly("ativa", "encerrada", "Ativa"),
            )

        def make_student_class_keys() -> dict:
            return dict(
                fk_aluno=self.key_of("tb_aluno"), fk_turma=self.key_of("tb_turma")
            )

        self.table("tb_turma", 24, make_class_row)
        self.table(
            "tb_matricula",
            80,
            lambda: dict(
                **make_student_class_keys(),
                data_matricula=self.pick(date(2025, 2, 1), self.day()),
                situacao_matricula=self.pick(
                    *["ativa"] * 9, "cancelada", "concluida", "ATIVA"
                ),
                data_encerramento=self.mostly(None, self.day()),
            ),
        )
        self.table(
            "tb_lista_espera",
            60,
            lambda: dict(
                **make_student_class_keys(),
                data_solicitacao=self.day(),
                status_espera=self.mostly("aguardando", "chamado", ""),
            ),
        )
        self.table(
            "tb_alerta",
            40,
            lambda: dict(
                fk_aluno=self.key_of("tb_aluno"),
                fk_funcionario=self.key_of("tb_funcionario"),
                tipo_alerta=self.pick("Vulnerabilidade", "Evasao Iminente"),
                nivel_risco=self.pick("Baixo", "Medio", "Alto", "Critico", "Crítico"),
                data_alerta=self.day(),
                status_alerta=self.pick("Aberto", "Resolvido", "resolvido"),
            ),
        )

    def links(self) -> None:
        def make_foreign_keys(**parents: str) -> dict:
            return {
                column: self.key_of(parent, nullable=True)
                for column, parent in parents.items()
            }

        # Each link type also populates foreign key columns that do not apply to it.
        all_parents = dict(
            fk_aluno="tb_aluno", fk_aluno_2="tb_aluno", fk_responsavel="tb_responsavel"
        )
        all_parents |= dict(fk_funcionario="tb_funcionario", fk_turma="tb_turma")
        self.table(
            "tb_aluno_responsavel",
            150,
            lambda: dict(
                **make_foreign_keys(**all_parents),
                responsavel_legal=self.mostly(True, False, None),
            ),
        )
        self.table(
            "tb_vinculo_familiar",
            70,
            lambda: dict(
                **make_foreign_keys(**all_parents),
                tipo_vinculo=self.mostly("primo", None),
            ),
        )
        self.table("tb_professor_turma", 30, lambda: make_foreign_keys(**all_parents))
        self.add(
            "tb_professor_turma",
            origem="TB_PROFESSOR_TURMA",
            **make_foreign_keys(**all_parents),
        )

    def funding(self) -> None:
        def make_expense_row() -> dict:
            return dict(
                data_despesa=self.day(),
                valor=self.money(),
                fk_repasse=self.key_of("tb_repasse", nullable=True),
                fk_funcionario=self.key_of("tb_funcionario", nullable=True),
                nome_categoria=self.mostly(
                    self.pick("Água", "agua", "Lanche"),
                    None,
                    "",
                    "Pagamento de Pessoal",
                ),
                mes_referencia=self.month(None),
                descricao=self.pick("Conta", "conta ", None),
                nota_fiscal=self.pick("NF-1", "nf-1", "NF 1", None),
            )

        self.table(
            "tb_repasse",
            40,
            lambda: dict(
                nome_programa=self.mostly(
                    f"Programme {self.random.randrange(25)}", "", "programme 1"
                ),
                valor_repasse=self.money(),
                mes_referencia=self.month(),
            ),
        )
        self.table("tb_gasto", 45, make_expense_row)
        self.table(
            "tb_pagamento_funcionario",
            45,
            lambda: dict(
                **make_expense_row(), situacao=self.mostly("pago", "paga", None)
            ),
        )
        self.table("tb_fatura", 30, make_expense_row)
        self.add(
            "tb_gasto",
            **make_expense_row() | dict(origem="tb_outra", nome_categoria="Elsewhere"),
        )
        self.table(
            "tb_frequencia",
            700,
            lambda: dict(
                fk_matricula=self.key_of("tb_matricula"),
                fk_repasse=self.pick(None, self.key_of("tb_repasse")),
                data_aula=self.day(),
                presente=self.random.random() < 0.7,
                motivo_falta=self.pick(
                    None,
                    None,
                    self.mostly("Ill", "", "two\nlines", "é" * 100, "é" * 101),
                ),
            ),
        )

    def form(self) -> str | None:
        form = dict(
            nome_aluno=self.mostly("Joãozinho", None, "", "n" * 61),
            nis_aluno=self.mostly(
                f"{self.random.randrange(380, 440):011d}",
                10**10 + self.random.randrange(9),
                42,
            ),
            cpf_aluno=self.mostly(
                make_valid_cpf(self.random.randrange(380, 440)),
                self.cpf(9),
                "00000000190",
            ),
            sexo="Masculino",
            data_nascimento=self.mostly(
                str(self.birth()), "2015-02-30", "2015-3-4", "2015-03-04 ", "20150304"
            ),
        )
        form |= self.pick(
            {},
            {"raca_cor": self.mostly("Preta", None, "")},
            {"Sexo": "?", "notes": {"raca_cor": [1]}},
        )
        payload = json.dumps(form, ensure_ascii=self.pick(True, False))
        return self.mostly(
            payload,
            None,
            "",
            "null",
            "{}",
            payload[:-9],
            f"[{payload}]",
            f"{payload} x",
            payload.replace('"', "'"),
        )

    def write(self) -> None:
        operation = self.pick(
            *["matricular"] * 9,
            *["encerrar", "enfileirar", "inserir_aluno"] * 3,
            *["alterar_situacao", "alterar_nascimento"] * 2,
            self.pick("corrigir_gasto", "corrigir_pagamento"),
            self.pick("excluir_aluno", "excluir_repasse"),
            "trocar_chave",
        )
        statuses = {
            "matricular": [*["ativa"] * 8, "cancelada"],
            "encerrar": ["cancelada", "concluida"],
            "enfileirar": [*["aguardando"] * 4, "chamado"],
        }.get(operation, ["ativo", "inativo", "concluido"])
        reported_date = (
            self.birth()
            if operation == "alterar_nascimento"
            else self.pick(date(2025, 2, 1), date(2025, 8, 1))
        )
        self.feed(
            operation,
            recebido_em=datetime(
                2025, 7, self.random.randint(9, 14), self.random.randrange(24)
            ),
            fk_aluno=self.key_of("tb_aluno", nullable=True),
            fk_turma=self.key_of("tb_turma", nullable=True),
            fk_matricula=self.key_of("tb_matricula", nullable=True),
            fk_despesa=self.key_of("tb_gasto", nullable=True),
            fk_repasse=self.key_of("tb_repasse", nullable=True),
            nova_chave=self.mostly(
                self.random.randrange(30), self.key_of("tb_aluno", nullable=True), None
            ),
            data_informada=self.mostly(reported_date, reported_date, None),
            situacao=self.mostly(self.pick(*statuses), "ativa", "ATIVA", None),
            valor=self.mostly(self.money(), None),
            da_fila=self.pick(True, True, False, None),
            dados=self.form(),
        )


def fill_random_extracts(extracts: ExtractsBuilder, seed: int) -> ExtractsBuilder:
    """Populate every extract, duplicate some attendance and change feed rows, and randomize the row order."""
    generator = _Generator(extracts, seed)
    generator.people()
    generator.schooling()
    generator.links()
    generator.funding()
    for _ in range(800):
        generator.write()
    for extract in ("tb_frequencia", CHANGE_FEED):
        extracts.rows[extract] += generator.random.choices(extracts.rows[extract], k=60)
    for rows in extracts.rows.values():
        generator.random.shuffle(rows)
    return extracts
