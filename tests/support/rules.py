"""Table validation rules, defined independently of the library's catalog so that tests catch errors in either."""

from typing import NamedTuple


class TableRules(NamedTuple):
    """``columns`` maps each column to its max length, allowed values, referenced table, or None if unconstrained."""

    key: str
    columns: dict[str, int | set[str] | str | None]
    unique: list[str]
    optional: tuple[str, ...] = ()


_KINSHIP_TYPES = {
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
}

RULES = {
    "tb_aluno": TableRules(
        "pk_aluno",
        dict(
            nome_aluno=60,
            nis_aluno=11,
            cpf_aluno=11,
            sexo={"Masculino", "Feminino"},
            data_nascimento=None,
            raca_cor={
                "Branca",
                "Preta",
                "Parda",
                "Amarela",
                "Indigena",
                "Nao declarada",
            },
            situacao_aluno={"ativo", "inativo", "transferido", "concluido"},
        ),
        ["nis_aluno", "cpf_aluno"],
    ),
    "tb_responsavel": TableRules(
        "pk_responsavel",
        dict(cpf_responsavel=11, nome_responsavel=120),
        ["cpf_responsavel"],
    ),
    "tb_turma": TableRules(
        "pk_turma",
        dict(
            nome_turma=50,
            turno={"Manha", "Tarde"},
            faixa_etaria_inicio=None,
            faixa_etaria_fim=None,
            capacidade_max=None,
            status_turma={"ativa", "encerrada"},
        ),
        ["nome_turma ano_letivo"],
    ),
    "tb_funcionario": TableRules(
        "pk_funcionario",
        dict(
            cpf_funcionario=11,
            nome_funcionario=50,
            nome_cargo=30,
            tipo_vinculo={"CLT", "Estatutario", "Voluntario"},
            salario=None,
            carga_horaria_semanal=None,
            status_funcionario={"ativo", "afastado", "desligado"},
        ),
        ["cpf_funcionario"],
    ),
    "tb_aluno_responsavel": TableRules(
        "pk_vinculo",
        dict(
            fk_aluno="tb_aluno",
            fk_responsavel="tb_responsavel",
            parentesco=_KINSHIP_TYPES,
            responsavel_legal=None,
        ),
        ["fk_aluno fk_responsavel"],
    ),
    "tb_vinculo_familiar": TableRules(
        "pk_vinculo",
        dict(
            fk_aluno="tb_aluno",
            fk_aluno_2="tb_aluno",
            tipo_vinculo={"irmao", "gemeo", "primo", "outro"},
        ),
        ["fk_aluno fk_aluno_2"],
    ),
    "tb_professor_turma": TableRules(
        "pk_vinculo",
        dict(fk_funcionario="tb_funcionario", fk_turma="tb_turma"),
        ["fk_funcionario fk_turma"],
    ),
    "tb_matricula": TableRules(
        "pk_matricula",
        dict(
            fk_aluno="tb_aluno",
            fk_turma="tb_turma",
            data_matricula=None,
            situacao_matricula={"ativa", "cancelada", "concluida"},
            data_encerramento=None,
        ),
        ["fk_aluno fk_turma data_matricula"],
        optional=("data_encerramento",),
    ),
    "tb_lista_espera": TableRules(
        "pk_lista_espera",
        dict(
            fk_aluno="tb_aluno",
            fk_turma="tb_turma",
            data_solicitacao=None,
            status_espera={"aguardando", "chamado", "matriculado", "cancelado"},
            data_chamada=None,
        ),
        ["fk_aluno fk_turma"],
        optional=("data_chamada",),
    ),
    "tb_frequencia": TableRules(
        "pk_frequencia",
        dict(fk_matricula="tb_matricula", fk_repasse="tb_repasse", motivo_falta=100),
        ["fk_matricula data_aula"],
        optional=("fk_repasse", "motivo_falta"),
    ),
    "tb_alerta": TableRules(
        "pk_alerta",
        dict(
            fk_aluno="tb_aluno",
            fk_funcionario="tb_funcionario",
            tipo_alerta={"Frequencia Critica", "Vulnerabilidade", "Evasao Iminente"},
            nivel_risco={"Baixo", "Medio", "Alto", "Critico"},
            descricao_alerta=200,
            status_alerta={"Aberto", "Em Acompanhamento", "Resolvido"},
        ),
        ["fk_aluno tipo_alerta data_alerta"],
    ),
    "tb_repasse": TableRules(
        "pk_repasse",
        dict(nome_programa=50, valor_repasse=None, mes_referencia=7, descricao=200),
        ["nome_programa mes_referencia"],
        optional=("descricao",),
    ),
    "tb_gasto": TableRules(
        "pk_despesa",
        dict(
            valor=None,
            fk_repasse="tb_repasse",
            nome_categoria=60,
            descricao=200,
            nota_fiscal=50,
        ),
        ["fk_repasse nota_fiscal"],
        optional=("descricao", "nota_fiscal"),
    ),
    "tb_pagamento_funcionario": TableRules(
        "pk_despesa",
        dict(
            valor=None,
            fk_funcionario="tb_funcionario",
            fk_repasse="tb_repasse",
            mes_referencia=7,
            situacao={"pendente", "pago"},
        ),
        ["fk_funcionario mes_referencia"],
    ),
    "tb_fatura": TableRules(
        "pk_despesa",
        dict(
            valor=None,
            nome_categoria=60,
            descricao=200,
            situacao={"pendente", "paga", "vencida"},
        ),
        ["nome_categoria descricao data_despesa"],
    ),
}
