"""Column names and schemas shared across the library."""

from pyspark.sql import DataFrame

# The 30 fields of a registry record, in source file order.
REGISTRY_FIELDS = (
    "cnpj_basico",
    "cnpj_ordem",
    "cnpj_dv",
    "identificador_matriz_filial",
    "nome_fantasia",
    "situacao_cadastral",
    "data_situacao_cadastral",
    "motivo_situacao_cadastral",
    "nome_cidade",
    "pais",
    "data_ini_atividade",
    "cnae_fiscal_principal",
    "cnae_fiscal_secundaria",
    "tipo_logradouro",
    "logradouro",
    "numero",
    "complemento",
    "bairro",
    "cep",
    "uf",
    "municipio",
    "ddd_1",
    "telefone_1",
    "ddd_2",
    "telefone_2",
    "ddd_fax",
    "fax",
    "correio_eletronico",
    "situacao_especial",
    "data_situacao_especial",
)

KEY_FIELDS = ("cnpj_basico", "cnpj_ordem", "cnpj_dv")
CODE_FIELDS = ("cnae_fiscal_principal", "cnae_fiscal_secundaria")
# The fields required to build a record's (cnpj, cnae) pairs.
PAIR_FIELDS = KEY_FIELDS + CODE_FIELDS

PAIR = ["cnpj", "cnae"]
SNAPSHOT_COLUMNS = ["snapshot_month", *PAIR]
INTERVAL_COLUMNS = [*PAIR, "valid_from_month", "valid_to_month"]


def build_string_schema(*names: str) -> str:
    """Build a DDL schema of string columns, which preserves leading zeros."""
    return ", ".join(f"{name} string" for name in names)


REGISTRY_SCHEMA = build_string_schema(*REGISTRY_FIELDS)
SNAPSHOT_SCHEMA = build_string_schema(*SNAPSHOT_COLUMNS)
INTERVAL_SCHEMA = build_string_schema(*INTERVAL_COLUMNS)


def get_unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it matches no column in ``dfs``, ignoring case."""
    existing_columns = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_columns:
        name += "_"
    return name
