"""Format validation for ids and contacts, CPF (tax id) validation, and student codes."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Accepted formats. Digits and letters are ASCII, and a pattern must match the whole value.
ID_PATTERN = r"[0-9]{11}"
MONTH_PATTERN = r"[0-9]{4}-[0-9]{2}"
DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
PHONE_PATTERN = r"\([0-9]{2}\) [0-9]{4,5}-[0-9]{4}"

# Has valid check digits, but is a well-known placeholder rather than a real CPF.
PLACEHOLDER_CPF = "12345678909"


def matches_pattern_sql(value: str, pattern: str) -> str:
    """Build a SQL predicate for a full regex match. Unlike ``$``, the end anchor rejects a trailing newline."""
    return rf"{value} RLIKE r'\A(?:{pattern})\z'"


def _check_digit_valid_sql(cpf: str, position: int) -> str:
    weighted_digit = (
        f"(ascii(substring({cpf}, place, 1)) - 48) * ({position + 1} - place)"
    )
    weighted_sum = f"aggregate(sequence(1, {position - 1}), 0, (total, place) -> total + {weighted_digit})"
    # 10 * sum is congruent to -sum modulo 11, and the final modulo 10 maps a remainder of 10 to 0.
    return (
        f"{weighted_sum} * 10 % 11 % 10 = ascii(substring({cpf}, {position}, 1)) - 48"
    )


def cpf_error_sql(cpf: str) -> str:
    """Build SQL for a CPF's validation error code (``formato``, ``sequencia`` or ``digito``); null if it is valid."""
    return f"""CASE
        WHEN ({matches_pattern_sql(cpf, ID_PATTERN)}) IS NOT TRUE THEN 'formato'
        WHEN {cpf} IN (repeat(left({cpf}, 1), 11), '{PLACEHOLDER_CPF}') THEN 'sequencia'
        WHEN NOT ({_check_digit_valid_sql(cpf, 10)} AND {_check_digit_valid_sql(cpf, 11)}) THEN 'digito'
    END"""


def cpf_error(cpf: str) -> Column:
    """Return a CPF's validation error code, or null if it is valid."""
    return expr(cpf_error_sql(cpf))


def malformed_contact_sql(contact_type: str, value: str) -> str:
    """Build a SQL predicate that is true for a null or malformed e-mail address or phone number."""
    return f"""CASE {contact_type}
        WHEN 'email' THEN ({matches_pattern_sql(value, EMAIL_PATTERN)}) IS NOT TRUE
        WHEN 'telefone' THEN ({matches_pattern_sql(value, PHONE_PATTERN)}) IS NOT TRUE
        ELSE false
    END"""


def primary_phones(contacts: str) -> Column:
    """Extract the primary phone numbers from a contacts array, keeping duplicates."""
    return expr(
        f"filter({contacts}, c -> c.tipo_contato = 'telefone' AND c.principal).valor_contato"
    )


def student_code(key: str) -> Column:
    """Return ``CA`` plus the key zero-padded to six digits. Longer keys are not truncated, so codes stay unique."""
    return expr(
        f"concat('CA', lpad(string({key}), greatest(6, length(string({key}))), '0'))"
    )
