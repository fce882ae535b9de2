"""Fixed vocabularies and parameters of the site-selection workload.

Values that must match the public data formats (survey variable codes, map tag
keys, road classes) are stated here once, in their natural order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# American Community Survey 5-year variable codes and the measure names they become.
CENSUS_VARIABLES: tuple[tuple[str, str], ...] = (
    ("B01003_001E", "total_population"),
    ("B01001_003E", "male_under_5"),
    ("B01001_027E", "female_under_5"),
    ("B01001_007E", "male_18_to_24"),
    ("B01001_031E", "female_18_to_24"),
    ("B01001_013E", "male_45_to_54"),
    ("B01001_037E", "female_45_to_54"),
    ("B01001_016E", "male_65_to_74"),
    ("B01001_040E", "female_65_to_74"),
    ("B19013_001E", "median_household_income"),
    ("B19301_001E", "per_capita_income"),
    ("B19001_002E", "income_less_10k"),
    ("B19001_003E", "income_10k_15k"),
    ("B19001_004E", "income_15k_20k"),
    ("B19001_005E", "income_20k_25k"),
    ("B19001_006E", "income_25k_30k"),
    ("B19001_007E", "income_30k_35k"),
    ("B19001_008E", "income_35k_40k"),
    ("B19001_009E", "income_40k_45k"),
    ("B19001_010E", "income_45k_50k"),
    ("B19001_011E", "income_50k_60k"),
    ("B19001_012E", "income_60k_75k"),
    ("B19001_013E", "income_75k_100k"),
    ("B19001_014E", "income_100k_125k"),
    ("B19001_015E", "income_125k_150k"),
    ("B19001_016E", "income_150k_200k"),
    ("B19001_017E", "income_200k_plus"),
    ("B11001_001E", "total_households"),
    ("B15003_017E", "high_school_grad"),
    ("B15003_022E", "bachelors_degree"),
    ("B15003_023E", "masters_degree"),
    ("B15003_024E", "professional_degree"),
    ("B15003_025E", "doctorate_degree"),
    ("B23025_002E", "in_labor_force"),
    ("B23025_005E", "employed"),
    ("B23025_007E", "not_in_labor_force"),
    ("B23025_004E", "unemployment_count"),
    ("B25077_001E", "median_home_value"),
    ("B25002_003E", "vacant_housing_units"),
    ("B25064_001E", "median_gross_rent"),
    ("B08303_001E", "total_commuters"),
    ("B08303_002E", "commute_under_10_min"),
    ("B08303_008E", "commute_30_44_min"),
    ("B08303_012E", "commute_60_89_min"),
    ("B08303_013E", "commute_90_plus_min"),
)

# Rate measures: carried from one zone, never summed or zero-filled.
RATE_MEASURES: tuple[str, ...] = (
    "median_household_income",
    "median_home_value",
    "median_gross_rent",
    "per_capita_income",
)

# Count measures in table order (population, income bands, households, education,
# employment, housing, commute); these are apportioned by area.
COUNT_MEASURES: tuple[str, ...] = (
    "total_population",
    "male_under_5", "female_under_5", "male_18_to_24", "female_18_to_24",
    "male_45_to_54", "female_45_to_54", "male_65_to_74", "female_65_to_74",
    "income_less_10k", "income_10k_15k", "income_15k_20k", "income_20k_25k",
    "income_25k_30k", "income_30k_35k", "income_35k_40k", "income_40k_45k",
    "income_45k_50k", "income_50k_60k", "income_60k_75k", "income_75k_100k",
    "income_100k_125k", "income_125k_150k", "income_150k_200k", "income_200k_plus",
    "total_households",
    "high_school_grad", "bachelors_degree", "masters_degree", "professional_degree",
    "doctorate_degree",
    "in_labor_force", "employed", "not_in_labor_force", "unemployment_count",
    "vacant_housing_units",
    "total_commuters", "commute_under_10_min", "commute_30_44_min", "commute_60_89_min",
    "commute_90_plus_min",
)

# All 45 measures in output order: the 41 counts, then the 4 rates.
ALL_MEASURES: tuple[str, ...] = COUNT_MEASURES + RATE_MEASURES

# Map tag keys that define a point of interest category, in priority order.
POI_CATEGORIES: tuple[str, ...] = (
    "shop", "amenity", "leisure", "tourism", "office", "public_transport", "railway",
)

# Tag keys that make a map node a raw POI candidate (categories plus two extra keys).
POI_NODE_KEYS: tuple[str, ...] = (
    "amenity", "shop", "leisure", "tourism", "office", "public_transport", "railway",
    "natural", "building",
)

# Address tag keys joined into a one-line address, in this order.
ADDRESS_KEYS: tuple[str, ...] = (
    "addr:housenumber", "addr:street", "addr:city", "addr:state", "addr:postcode",
)

# Competitor brands tracked by name.
BRANDS: tuple[str, ...] = ("ValueMart", "QuickShop Market", "SaveMore", "FreshChoice", "BudgetPlus")

# Road classes that cars use; the first five also have *_link variants.
FAST_ROADS: tuple[str, ...] = ("motorway", "trunk", "primary", "secondary")
DRIVABLE_ROADS: tuple[str, ...] = (
    "motorway", "trunk", "primary", "secondary", "tertiary",
    "unclassified", "residential", "living_street", "service",
)
LINK_ROADS: tuple[str, ...] = tuple(f"{k}_link" for k in DRIVABLE_ROADS[:5])
FAST_SPEED_KMH = 60.0
SLOW_SPEED_KMH = 30.0

# Earth radii: kilometres for the grid projection, metres for road lengths,
# miles for site distances.
EARTH_RADIUS_KM = 6371.0088
EARTH_RADIUS_M = 6371008.8
EARTH_RADIUS_MILES = 3959.0

# Hexagon grid at resolution 8: circumradius in km and nominal cell area in km².
GRID_RESOLUTION = 8
HEX_SIDE_KM = 0.532608
CELL_AREA_KM2 = 0.737

MISSING_DISTANCE = 999999.0


@dataclass(frozen=True)
class SalesModel:
    """Fixed linear sales formula; nothing is fitted."""

    base: float = 300000.0
    young_adults: float = 30.0
    high_income: float = 5.0
    degrees: float = 3.0
    poi: float = 100.0
    valuemart_miles: float = 10000.0
    quickshop_miles: float = 5000.0
    population_divisor: float = 100.0


@dataclass(frozen=True)
class DriveTimes:
    """Drive-time budget in minutes per urbanicity class; unknown classes use suburban."""

    urban: int = 5
    suburban: int = 5
    rural: int = 5


@dataclass(frozen=True)
class SeedDefaults:
    """Constant fields of generated new-store records."""

    area_code: str = "774"
    store_type: str = "New Expansion"
    street: str = "Expansion Blvd"
    store_services: str = "Planned Location"
    country: str = "United States"
    country_code: str = "US"
    default_city: str | None = None
    default_county: str | None = None
    state: str | None = None
    zip_code: str | None = None
    store_hours: str | None = None
    geo_accuracy: str | None = None
    start_number: int = 20000


@dataclass(frozen=True)
class SelectionRule:
    """Greedy spaced selection limits."""

    k: int = 5
    min_existing_miles: float = 2.0
    min_new_miles: float = 3.0


@dataclass(frozen=True)
class UrbanicityWeights:
    """Weights of the urbanicity score; only POI density is used by default."""

    poi: float = 0.4
    deciles_urban: tuple[int, ...] = field(default=(8, 9, 10))
    deciles_suburban: tuple[int, ...] = field(default=(4, 5, 6, 7))
