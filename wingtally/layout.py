"""The checklist file format: markers, column positions and covariate names."""

EVENT_ID = "SAMPLING_EVENT_ID"
HEADER_PREFIX = EVENT_ID + ","

# Column names for the target species and the published prediction, in files and in typed tables.
TARGET = "Agelaius_phoeniceus"
TARGET_COLUMN = "agelaius_phoeniceus"
PREDICTION = "SAW_AGELAIUS_PHOENICEUS"
PREDICTION_COLUMN = "saw_agelaius_phoeniceus"

# Sentinel values for "value unknown" and "species present but not counted".
MISSING_MARKER = "?"
PRESENCE_MARKER = "X"

# Column positions in the wide files. Each of the three blocks (visit and species, site, climate)
# starts with the event and site ids. Training drops all of these ids; scoring keeps the first pair.
SPECIES_SLICE = slice(19, 953)
TRAINING_SLICES = (slice(2, 953), slice(955, 1016), slice(1018, None))
SCORING_SLICES = (slice(0, 953), slice(955, 1016), slice(1018, None))

_CLIMATE_CLASSES = ("temp_avg", "temp_min", "temp_max", "prec", "snow")
_LAND_COVER_YEARS = (2001, 2006, 2011)
_LAND_COVER_CLASSES = (11, 12, 21, 22, 23, 24, 31, 41, 42, 43, 52, 71, 81, 82, 90, 95)

# Candidate feature columns and their types, in table order.
COVARIATE_TYPES = {
    "latitude": "double",
    "longitude": "double",
    "pop00_sqmi": "double",
    "housing_density": "double",
    "housing_percent_vacant": "double",
    "elev_gt": "int",
    "elev_ned": "double",
    "bcr": "int",
    **{f"caus_{climate}": "int" for climate in _CLIMATE_CLASSES},
    **{
        f"nlcd{year}_fs_c{cover}_7500_pland": "double"
        for year in _LAND_COVER_YEARS
        for cover in _LAND_COVER_CLASSES
    },
    **{f"caus_temp_avg{month:02d}": "int" for month in range(1, 6)},
}
COVARIATES = tuple(COVARIATE_TYPES)
