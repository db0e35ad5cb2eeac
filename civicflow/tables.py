"""Staging table specifications of the warehouse.

Each spec fixes a table's entity (namespace), its staging columns in order with their
staging types, the column used to split a parallel source read, and the casts that
make its typed Bronze copy. The DDL types mirror the staging database: text for
varchar columns, exact decimals for identifiers and amounts, dates, and second-precision
load stamps kept as ``timestamp_ntz`` so they never move with the session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructField, StructType, _parse_datatype_string


@dataclass(frozen=True)
class TableSpec:
    name: str
    entity: str
    columns: tuple[tuple[str, str], ...]
    split_column: str
    strict_long: tuple[str, ...] = ()
    strict_int: tuple[str, ...] = ()
    lenient_int: tuple[str, ...] = ()
    key_long: tuple[str, ...] = ()
    cursor: str | None = None
    not_null: tuple[str, ...] = field(default=())
    text_limits: tuple[tuple[str, int], ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(c, _parse_datatype_string(t), c not in self.not_null) for c, t in self.columns]
        )


PERSONAL_INFO = TableSpec(
    name="personal_info",
    entity="cspd",
    columns=(
        ("National_Number", "string"),
        ("First_Name", "string"),
        ("Second_Name", "string"),
        ("Third_Name", "string"),
        ("Family_Name", "string"),
        ("Gender", "string"),
        ("Religion_Code", "string"),
        ("Social_Status_Code", "string"),
        ("Nationality_Code", "string"),
        ("Birth_Country_Code", "string"),
        ("Birth_Governorate_Code", "string"),
        ("Birth_Liwa_Code", "string"),
        ("Birth_Kada_Code", "string"),
        ("Birth_City_Code", "string"),
        ("Birth_Date", "date"),
        ("Father_National_Number", "string"),
        ("Mother_National_Number", "string"),
        ("Civil_Reg_Office_Code", "string"),
        ("Civil_Registration_Number", "string"),
        ("Family_Book_Pub_Office_Code", "string"),
        ("Family_Book_Number", "string"),
        ("Family_Book_Issue_Date", "date"),
        ("Identity_Pub_Office_Code", "string"),
        ("Identity_Number", "string"),
        ("Identity_Issue_Date", "date"),
        ("Identity_Expired_Date", "date"),
        ("Passport_Pub_Office_Code", "string"),
        ("Passport_Number", "string"),
        ("Passport_Issue_date", "date"),
        ("Passport_Expired_date", "date"),
        ("Passport_File_Office_Code", "string"),
        ("Passport_File_Number", "string"),
        ("IS_Alive", "string"),
        ("FAM_STS", "string"),
        ("Mother_Name", "string"),
        ("Birth_Country", "string"),
        ("Load_Date", "timestamp_ntz"),
    ),
    split_column="Birth_Date",
    strict_long=(
        "National_Number",
        "Birth_Liwa_Code",
        "Birth_Kada_Code",
        "Father_National_Number",
        "Mother_National_Number",
    ),
    strict_int=("Gender", "Social_Status_Code", "Birth_Country_Code", "Birth_Governorate_Code"),
    lenient_int=("Religion_Code",),
    not_null=("National_Number",),
    text_limits=(
        ("National_Number", 10),
        ("First_Name", 30),
        ("Second_Name", 20),
        ("Third_Name", 20),
        ("Family_Name", 20),
        ("Gender", 1),
        ("Religion_Code", 2),
        ("Social_Status_Code", 2),
        ("Nationality_Code", 3),
        ("Birth_Country_Code", 10),
        ("Birth_Governorate_Code", 2),
        ("Birth_Liwa_Code", 2),
        ("Birth_Kada_Code", 1),
        ("Birth_City_Code", 10),
        ("Father_National_Number", 10),
        ("Mother_National_Number", 10),
        ("Civil_Reg_Office_Code", 3),
        ("Civil_Registration_Number", 7),
        ("Family_Book_Pub_Office_Code", 3),
        ("Family_Book_Number", 7),
        ("Identity_Pub_Office_Code", 3),
        ("Identity_Number", 8),
        ("Passport_Pub_Office_Code", 3),
        ("Passport_Number", 8),
        ("Passport_File_Office_Code", 3),
        ("Passport_File_Number", 20),
        ("IS_Alive", 1),
        ("FAM_STS", 2),
        ("Mother_Name", 30),
        ("Birth_Country", 10),
    ),
)

SALARIES = TableSpec(
    name="salaries",
    entity="ssc",
    columns=(
        ("Source_Type_Code", "int"),
        ("Source_Type_Name", "string"),
        ("Work_Type", "string"),
        ("DType", "string"),
        ("National_Number", "string"),
        ("Social_Security_Number", "decimal(10,0)"),
        ("Personal_Number", "decimal(10,0)"),
        ("Card_Number", "decimal(10,0)"),
        ("Salary", "decimal(10,3)"),
        ("Last_Subscription_Date", "date"),
        ("Pension_Type", "string"),
        ("Pension_Active", "string"),
        ("Sector", "string"),
        ("Retired_From_Facility_Name", "string"),
        ("Agent_Name", "string"),
        ("Last_Active_Subscription_Date", "date"),
        ("Last_Active_subscription_Count", "decimal(5,0)"),
        ("First_Subscription_Date", "date"),
        ("Total_Subscriptions_Count", "decimal(5,0)"),
        ("RATDISB", "decimal(10,3)"),
        ("Workplace_Name", "string"),
        ("Workplace_National_Number", "decimal(10,0)"),
        ("Sector_Code", "decimal(2,0)"),
        ("Sub_Sector_Code", "decimal(4,0)"),
        ("Branch_Code", "decimal(2,0)"),
        ("Load_Date", "timestamp_ntz"),
    ),
    split_column="Social_Security_Number",
    strict_long=("National_Number",),
    not_null=(
        "Source_Type_Code",
        "Source_Type_Name",
        "Work_Type",
        "DType",
        "National_Number",
        "Social_Security_Number",
    ),
    text_limits=(
        ("Source_Type_Name", 100),
        ("Work_Type", 100),
        ("DType", 100),
        ("National_Number", 10),
        ("Pension_Type", 200),
        ("Pension_Active", 10),
        ("Sector", 50),
        ("Retired_From_Facility_Name", 750),
        ("Agent_Name", 300),
        ("Workplace_Name", 600),
    ),
)

INSURED_INFO = TableSpec(
    name="insured_info",
    entity="ssc",
    columns=(
        ("Social_Security_Number", "decimal(10,0)"),
        ("National_Number", "string"),
        ("Personal_Number", "decimal(10,0)"),
        ("Load_Date", "timestamp_ntz"),
    ),
    split_column="Social_Security_Number",
    strict_long=("National_Number",),
    not_null=("Social_Security_Number",),
    text_limits=(("National_Number", 10),),
)

INSURED_YEARLY_SALARY = TableSpec(
    name="insured_yearly_salary",
    entity="ssc",
    columns=(
        ("Social_Security_Number", "decimal(10,0)"),
        ("Salary_Year", "decimal(4,0)"),
        ("Salary_Amount", "decimal(9,1)"),
        ("Load_Date", "timestamp_ntz"),
    ),
    split_column="Social_Security_Number",
    key_long=("Social_Security_Number",),
    not_null=("Social_Security_Number", "Salary_Year"),
)

INSURED_TRANSACTION = TableSpec(
    name="insured_transaction",
    entity="ssc",
    columns=(
        ("Social_Security_Number", "decimal(10,0)"),
        ("Start_Date", "date"),
        ("End_Date", "date"),
        ("Salary_Amount", "decimal(9,1)"),
        ("Load_Date", "timestamp_ntz"),
        ("message_num", "int"),
    ),
    split_column="Social_Security_Number",
    key_long=("Social_Security_Number",),
    cursor="message_num",
    not_null=("Social_Security_Number", "Start_Date"),
)

# Staging tables in the order the daily load reads them.
STAGING_TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (SALARIES, INSURED_INFO, INSURED_YEARLY_SALARY, INSURED_TRANSACTION, PERSONAL_INFO)
}

# The entity of the country dimension published beside the Gold tables.
DIMENSIONS_ENTITY = "dimensions"
