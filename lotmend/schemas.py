"""Declared schemas of the input tables and of the result message."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
QUANTITY = DecimalType(28, 6)
VARIANT = VariantType()


def struct_of(**fields: DataType) -> StructType:
    """Build a struct type with nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def array_of_structs(**fields: DataType) -> ArrayType:
    """Build an array type whose elements are structs with the given fields."""
    return ArrayType(struct_of(**fields))


# Lots have two ids. The log and error_info use the budget office's (lots.lot_id); contracts and
# documents use the marketplace's (lots.new_lot_id), although their column is also named lot_id.
TABLE_SCHEMAS = {
    "lot_history": struct_of(
        history_id=LONG,
        lot_id=LONG,
        created_at=TIMESTAMP,
        method=TEXT,
        request=TEXT,
        response=TEXT,
    ),
    "lots": struct_of(id=LONG, lot_id=LONG, new_lot_id=LONG, rmq_status=TEXT),
    "contracts": struct_of(
        contract_number=TEXT,
        customer_company_id=LONG,
        provider_company_id=LONG,
        contract_sum=MONEY,
        lot_id=LONG,
        deal_id=LONG,
        contract_date=TIMESTAMP,
    ),
    "deals": struct_of(id=LONG, status_id=INT),
    "contract_documents": struct_of(
        contract_number=TEXT,
        customer_id=LONG,
        provider_id=LONG,
        lot_id=LONG,
        is_qrcode_generated=BOOLEAN,
        doc_id=TEXT,
    ),
    "error_info": struct_of(lot_id=LONG),
    "contract_requests": struct_of(request_pos=LONG, contract_number=TEXT),
    "features": struct_of(
        id=LONG, name=TEXT, standard_feature_id=LONG, position_number=INT
    ),
    "feature_files": struct_of(
        file_id=LONG, standard_feature_id=LONG, title=TEXT, file_text=TEXT
    ),
    "feature_catalog": struct_of(
        feature_id=LONG,
        feature_type=INT,
        allowed_values=ArrayType(INT),
        min_value=INT,
        max_value=INT,
    ),
    "feature_rules": struct_of(
        rule_id=LONG,
        company_cert_id=LONG,
        source_feature_id=LONG,
        source_values_id=INT,
        target_feature_id=LONG,
        target_values=ArrayType(INT),
    ),
    "list_pairs": struct_of(
        pair_id=LONG, layout=TEXT, first_text=TEXT, second_text=TEXT
    ),
}

# Tables in the marketplace database that are included in snapshots.
DATABASE_TABLES = (
    "lot_history",
    "lots",
    "contracts",
    "deals",
    "contract_documents",
    "error_info",
)

# Result message schema, using the wire format's field names. Amounts are in minor units (1/100).
# SUMMA is a total, SUMNDS its VAT, AVANS an advance, TOVAR goods, TOVAREDIZM their unit of
# measure and KLS a budget account.
FUNDING = array_of_structs(
    NPOS=INT, KLS=TEXT, BANKCODE=TEXT, BANKACC=VARIANT, SUMMA=LONG, AVANS=LONG
)
GOODS = array_of_structs(
    NPOS=INT,
    FINYEAR=INT,
    KLS=TEXT,
    TOVAR=TEXT,
    TOVARNAME=TEXT,
    TOVARNOTE=TEXT,
    TOVAREDIZM=INT,
    TOVARAMOUNT=QUANTITY,
    TOVARPRICE=LONG,
    TOVARSUMMA=LONG,
    EXPENSE=TEXT,
    PROPERTIES=array_of_structs(
        PROP_NUMB=INT, PROP_NAME=TEXT, VAL_NUMB=INT, VAL_NAME=TEXT
    ),
    NOTE=array_of_structs(
        MARKA=TEXT,
        TECHSPEC=TEXT,
        MANUFACTURER=TEXT,
        COUNTRY=TEXT,
        GARANT=TEXT,
        GODIZG=TEXT,
        SROKGOD=TEXT,
        LICENSE=VARIANT,
    ),
    SPLIT=array_of_structs(MONTH=INT, TOVARAMOUNT=QUANTITY),
)
SCHEDULE = array_of_structs(
    FINYEAR=INT, MONTH=INT, KLS=TEXT, TOVARSUMMA=LONG, EXPENSE=TEXT, AVANS=LONG
)
LINKS = array_of_structs(FILENAME=TEXT, LINK=TEXT)
PAYLOAD = struct_of(
    LOTID=LONG,
    PROC_ID=INT,
    LOTDATE1=TEXT,
    LOTDATE2=TEXT,
    CONTRACTNUM=TEXT,
    CONTRACTDAT=TEXT,
    DVR=INT,
    ORGAN=TEXT,
    INN=TEXT,
    LS=TEXT,
    VENDORNAME=TEXT,
    VENDORBANK=TEXT,
    VENDORACC=TEXT,
    VENDORINN=TEXT,
    MALOY=TEXT,
    SUMMA=LONG,
    SUMNDS=LONG,
    SROK=INT,
    AVANS=LONG,
    AVANSDAY=INT,
    CONTRACTBEG=TEXT,
    CONTRACTEND=TEXT,
    PURPOSE=TEXT,
    VENDORTERR=TEXT,
    FINSRC=FUNDING,
    SPECIFICATIONS=GOODS,
    GRAFICS=SCHEDULE,
    LINKS=LINKS,
    BENEFICIAR=TEXT,
    RASCHOT=INT,
    REESTR_ID=VARIANT,
    PNFL=TEXT,
    VENDORCOUNTRY=TEXT,
    VENDORFORIEGIN=TEXT,
    VENDORINFO=TEXT,
    VENDORKLS=TEXT,
    GEN_ID=VARIANT,
    CONTRACT_ID=VARIANT,
    VERSION=INT,
)
RESULT_MESSAGE = struct_of(
    ETP_ID=INT, REQUEST_ID=INT, REPLY_TO=TEXT, METHOD_NAME=TEXT, PAYLOAD=PAYLOAD
)

# The only numeric field that may be null in a complete message.
OPTIONAL_NUMERIC_FIELDS = frozenset({"TOVAREDIZM"})
