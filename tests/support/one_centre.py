"""A clean single-centre dataset, small enough to verify every metric by hand. All personal data is synthetic."""

from datetime import date

from tests.support.extracts import ExtractsBuilder, make_contact, make_shift

RUN_DATE = date(2026, 6, 1)


def fill_one_centre(extracts: ExtractsBuilder) -> ExtractsBuilder:
    """Add three classes, four students and four staff, with one month of attendance and one transfer."""
    add = extracts.add
    for min_age, period, capacity in (
        (8, "Manha", 50),
        (10, "Manha", 60),
        (12, "Tarde", 60),
    ):
        add(
            "tb_turma",
            turno=period,
            faixa_etaria_inicio=min_age,
            faixa_etaria_fim=min_age + 2,
            capacidade_max=capacity,
        )

    phone = make_contact("telefone", "(11) 90000-0001")
    email = make_contact("email", "someone@example.org")
    add("tb_repasse", valor_repasse=18000)
    add("tb_gasto", valor=1200)
    add("tb_fatura", valor=450)
    for role, contract, salary in (
        ("Professora", "CLT", 3200),
        ("Professora", "CLT", 3200),
        ("Cook", "Estatutario", 2800),
        ("Head", "Estatutario", 4500),
    ):
        staff_id = add(
            "tb_funcionario",
            nome_cargo=role,
            tipo_vinculo=contract,
            salario=salary,
            jornada=[make_shift("Segunda")],
        )
        add("tb_pagamento_funcionario", fk_funcionario=staff_id, valor=salary)
    for teacher_id in (1, 2):
        for class_id in (3, 1, 2):
            add("tb_professor_turma", fk_funcionario=teacher_id, fk_turma=class_id)

    add(
        "tb_responsavel",
        contatos=[
            phone,
            email,
            make_contact("telefone", "(11) 3000-0002", primary=False),
        ],
    )
    add("tb_responsavel", contatos=[phone])
    for sex, birth_date, race, guardian_id, class_id in (
        ("Feminino", date(2016, 5, 10), "Parda", 1, 2),
        ("Masculino", date(2015, 11, 22), "Preta", 2, 2),
        ("Feminino", date(2013, 3, 8), "Branca", 1, 3),
        ("Masculino", date(2013, 7, 15), "Parda", 1, 3),
    ):
        student_id = add(
            "tb_aluno", sexo=sex, data_nascimento=birth_date, raca_cor=race
        )
        add("tb_aluno_responsavel", fk_aluno=student_id, fk_responsavel=guardian_id)
        enrolment_id = add("tb_matricula", fk_aluno=student_id, fk_turma=class_id)
        add(
            "tb_frequencia",
            fk_matricula=enrolment_id,
            fk_repasse=1,
            data_aula=date(2025, 3, 17),
            presente=student_id != 4,
        )
    add(
        "tb_frequencia",
        fk_matricula=1,
        data_aula=date(2025, 3, 18),
        presente=False,
        motivo_falta="Ill",
    )
    add("tb_vinculo_familiar", fk_aluno=3, fk_aluno_2=4)
    add("tb_alerta", fk_aluno=4, fk_funcionario=3, status_alerta="Em Acompanhamento")
    return extracts
