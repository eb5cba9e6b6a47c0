"""Column lists, declared record schemas and the fixed cut-offs of the analysis.

Every list keeps the order in which the analysis publishes its columns, so the
stored tables, the correlation screens and the model features line up.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# A business is "successful" when its success score is strictly above this value.
# It is the approximate 70th percentile of the score on the original review data.
SUCCESS_THRESHOLD = 0.11864548120240495

# A postal code is labelled successful when strictly more than this share of its
# restaurants are successful.
AREA_SUCCESS_SHARE = 0.3

# Seed and training share of the hash-based train/test split.
SPLIT_SEED = 11
TRAIN_SHARE = 0.7

# Census estimates are whole numbers stored as bare decimals.
CENSUS_DECIMAL = DecimalType(10, 0)

# The 17 attribute flags of the flattened business table: output name and the
# nested attribute it is read from.
FLAG_SOURCES = [
    ("goodforkids", "attributes.GoodForKids"),
    ("goodforgroup", "attributes.GoodForGroups"),
    ("goodfordessert", "attributes.GoodFor.dessert"),
    ("goodforlatenight", "attributes.GoodFor.latenight"),
    ("goodforlunch", "attributes.GoodFor.lunch"),
    ("goodfordinner", "attributes.GoodFor.dinner"),
    ("goodforbrunch", "attributes.GoodFor.brunch"),
    ("goodforbreakfast", "attributes.GoodFor.breakfast"),
    ("romantic", "attributes.Ambience.romantic"),
    ("intimate", "attributes.Ambience.intimate"),
    ("classy", "attributes.Ambience.classy"),
    ("hipster", "attributes.Ambience.hipster"),
    ("divey", "attributes.Ambience.divey"),
    ("touristy", "attributes.Ambience.touristy"),
    ("trendy", "attributes.Ambience.trendy"),
    ("upscale", "attributes.Ambience.upscale"),
    ("casual", "attributes.Ambience.casual"),
]
FLAGS = [name for name, _ in FLAG_SOURCES]

# Business columns copied unchanged into the flattened table, in order.
BUSINESS_BASE_COLUMNS = ["business_id", "zipcode", "open", "review_count", "name", "stars"]

# The 30 census columns: six texts, then 24 whole-number decimals.
CENSUS_TEXT_COLUMNS = ["regionid", "regionname", "city", "state", "metro", "countyname"]
CENSUS_PRICE_COLUMNS = ["2015_01", "2016_01", "2016_02"]

# Survey estimate codes of the raw export, in file order, and the census column
# each becomes.
SURVEY_ESTIMATES = [
    ("b01001_011e", "male_age_25_29"),
    ("b01001_035e", "female_age_25_29"),
    ("b02001_002e", "white"),
    ("b02001_003e", "black"),
    ("b02001_004e", "native_american"),
    ("b02001_005e", "asian"),
    ("b02001_006e", "pacific_islander"),
    ("b02001_007e", "other_race"),
    ("b02001_008e", "multiple_race"),
    ("b03001_003e", "hispanic"),
    ("b19013_001e", "median_household_income"),
    ("b19113_001e", "median_family_income"),
    ("b25001_001e", "total_housing_units"),
    ("b25002_002e", "occupied_housing_units"),
    ("b25003_002e", "owner_occupied_housing_units"),
    ("b25075_023e", "house_value_500g_750g"),
    ("b25075_024e", "house_value_750g_1m"),
    ("b25075_025e", "house_value_over_1m"),
    ("b25002_003e", "vacant_housing_units"),
    ("b25077_001e", "median_housing_value"),
    ("b25064_001e", "median_rent"),
]
SURVEY_RAW_COLUMNS = [raw for raw, _ in SURVEY_ESTIMATES]
CENSUS_ESTIMATE_COLUMNS = [name for _, name in SURVEY_ESTIMATES]
CENSUS_DECIMAL_COLUMNS = CENSUS_PRICE_COLUMNS + CENSUS_ESTIMATE_COLUMNS
CENSUS_COLUMNS = CENSUS_TEXT_COLUMNS + CENSUS_DECIMAL_COLUMNS

# What the survey writes where it has no estimate.
NO_ESTIMATE = -666666666.0

# Housing price months that feed the three census price columns.
HOUSING_PRICE_SOURCES = [
    ("price_2015_01", "2015_01"),
    ("price_2016_01", "2016_01"),
    ("price_2016_02", "2016_02"),
]

# Race and hispanic-origin counts summed into `population`. Hispanic people are
# also counted in a race, so the sum counts them twice; the analysis keeps it so.
POPULATION_TERMS = [
    "white",
    "black",
    "native_american",
    "asian",
    "pacific_islander",
    "other_race",
    "multiple_race",
    "hispanic",
]

# Population shares: output name and the count divided by population.
SHARE_SOURCES = [
    ("white_percent", "white"),
    ("black_percent", "black"),
    ("asian_percent", "asian"),
    ("pi_percent", "pacific_islander"),
    ("other_race_percent", "other_race"),
    ("multiple_percent", "multiple_race"),
    ("hispanic_percent", "hispanic"),
]
SHARES = [name for name, _ in SHARE_SOURCES]

# Columns of the flattened table, the span table, the score table and the fact table.
FLAGGED_COLUMNS = BUSINESS_BASE_COLUMNS + ["pricerange"] + FLAGS
SPAN_COLUMNS = FLAGGED_COLUMNS + ["days_open"]
MERGED_COLUMNS = SPAN_COLUMNS + CENSUS_COLUMNS + ["success_metric", "population"]
FACT_COLUMNS = MERGED_COLUMNS + ["success_class"]

# Correlation screens.
ATTRIBUTE_SCREEN = ["pricerange"] + FLAGS
CENSUS_SCREEN = [
    "2015_01",
    "2016_01",
    "2016_02",
    "male_age_25_29",
    "female_age_25_29",
    "white",
    "black",
    "population",
    "median_household_income",
    "median_family_income",
    "total_housing_units",
    "occupied_housing_units",
    "owner_occupied_housing_units",
    "house_value_500g_750g",
    "house_value_750g_1m",
    "house_value_over_1m",
    "vacant_housing_units",
    "median_housing_value",
    "median_rent",
]

# The 35 features of the business classifier, in model order.
BUSINESS_FEATURES = (
    FLAGS
    + ["pricerange", "2016_01", "2016_02", "male_age_25_29", "female_age_25_29"]
    + SHARES
    + [
        "median_household_income",
        "median_family_income",
        "vacant_housing_units",
        "median_housing_value",
        "median_rent",
        "population",
    ]
)

# County map: states left off the mainland map, and the six bin colours from
# lightest (bin 0) to darkest (bin 5). A county with no score is drawn black.
EXCLUDED_MAP_STATES = ["ak", "hi", "pr", "gu", "vi", "mp", "as"]
MAP_COLORS = ["#F1EEF6", "#D4B9DA", "#C994C7", "#DF65B0", "#DD1C77", "#980043"]
NO_DATA_COLOR = "black"
MAP_BIN_STEPS = 7
MAP_TOP_BIN = 5


def _struct(*names: str, kind=BooleanType()) -> StructType:
    return StructType([StructField(n, kind) for n in names])


_GOOD_FOR = _struct("dessert", "latenight", "lunch", "dinner", "brunch", "breakfast")
_AMBIENCE = _struct(
    "romantic", "intimate", "classy", "hipster", "divey", "touristy", "trendy", "upscale", "casual"
)
_PARKING = _struct("garage", "street", "validated", "lot", "valet")
_DAY = _struct("open", "close", kind=StringType())
_HOURS = StructType(
    [
        StructField(day, _DAY)
        for day in ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    ]
)


def _attributes(wide: bool) -> StructType:
    fields = [
        StructField("Takeout", BooleanType()),
        StructField("DriveThru", BooleanType()),
        StructField("GoodFor", _GOOD_FOR),
        StructField("Caters", BooleanType()),
    ]
    if wide:
        fields.append(StructField("NoiseLevel", StringType()))
    fields += [
        StructField("TakesReservations", BooleanType()),
        StructField("Delivery", BooleanType()),
        StructField("Ambience", _AMBIENCE),
        StructField("Parking", _PARKING),
        StructField("HasTV", BooleanType()),
        StructField("OutdoorSeating", BooleanType()),
    ]
    if wide:
        fields += [StructField("Attire", StringType()), StructField("Alcohol", StringType())]
    fields += [
        StructField("WaiterService", BooleanType()),
        StructField("AcceptsCreditCards", BooleanType()),
        StructField("GoodForKids", BooleanType()),
        StructField("GoodForGroups", BooleanType()),
        StructField("PriceRange", IntegerType()),
    ]
    return StructType(fields)


def business_schema(wide: bool = False) -> StructType:
    """Declared schema of business records.

    The narrow form carries what the success analysis reads; the wide form adds
    the address, city, state and the three text attributes.
    """
    fields = [StructField("business_id", StringType())]
    if wide:
        fields.append(StructField("full_address", StringType()))
    fields += [StructField("zipcode", StringType()), StructField("hours", _HOURS)]
    fields.append(StructField("open", BooleanType()))
    if wide:
        fields.append(StructField("city", StringType()))
    fields += [StructField("review_count", IntegerType()), StructField("name", StringType())]
    if wide:
        fields.append(StructField("state", StringType()))
    fields += [StructField("stars", StringType()), StructField("attributes", _attributes(wide))]
    return StructType(fields)


REVIEW_SCHEMA = StructType(
    [
        StructField("review_id", StringType()),
        StructField("business_id", StringType()),
        StructField("user_id", StringType()),
        StructField("stars", IntegerType()),
        StructField("date", StringType()),
        StructField("text", StringType()),
        StructField("votes", _struct("funny", "useful", "cool", kind=IntegerType())),
    ]
)

CENSUS_SCHEMA = StructType(
    [StructField(c, StringType()) for c in CENSUS_TEXT_COLUMNS]
    + [StructField(c, CENSUS_DECIMAL) for c in CENSUS_DECIMAL_COLUMNS]
)

SURVEY_CLEAN_SCHEMA = StructType(
    [StructField("geo_name", StringType())]
    + [StructField(c, StringType()) for c in SURVEY_RAW_COLUMNS]
    + [StructField("zip_code_tabulation_area", StringType())]
)
