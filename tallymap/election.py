"""Domain constants for the extracts and the map: key columns, categories, limits and display values."""

# Key columns for a county, an unpacked delivery, an inbox archive and a precinct shape.
COUNTY_KEYS = ["county_id"]
DELIVERY_KEYS = ["county_id", "snapshot"]
ARCHIVE_KEYS = ["county_id", "file_id"]
BOUNDARY_KEYS = ["county_id", "area_key"]

# Documented values for a ballot record's two categorical columns. The return method may also be missing.
VOTING_TYPES = ("Vote-By-Mail", "In Person Live Ballot", "CVR", "Early")
RETURN_METHODS = (
    "Mail",
    "Drop Box",
    "Vote Center Drop Off",
    "FAX",
    "Drop Off Location",
    "Other",
    "Non-Deliverable",
)

# Separately reported voting channels, each mapped to the (column, value) pair that selects its ballot records.
# CVR is conditional voter registration.
CHANNELS = {
    "mail": ("return_method", "Mail"),
    "drop_box": ("return_method", "Drop Box"),
    "drop_off": ("return_method", "Vote Center Drop Off"),
    "in_person": ("voting_type", "In Person Live Ballot"),
    "cvr": ("voting_type", "CVR"),
}
# Channels whose share of total votes appears in the map panel, in display order.
LABELLED_CHANNELS = ("mail", "drop_box", "in_person", "drop_off")

# Maximum valid precinct turnout, as a percentage after rounding.
TURNOUT_LIMIT = 100

# Turnout class breaks, then each class's fill color and legend label, in ascending order.
TURNOUT_BREAKS = (1, 10, 20, 30, 40, 50, 60, 70, 80, 90)
TURNOUT_CLASSES = (
    ("#C4CACF", "No Data"),
    ("#fcffdd", "< 10%"),
    ("#e6f9d5", "10-19%"),
    ("#c6edc8", "20-29%"),
    ("#9adcbb", "30-39%"),
    ("#59c8b2", "40-49%"),
    ("#00b1ae", "50-59%"),
    ("#0095af", "60-69%"),
    ("#0073ad", "70-79%"),
    ("#00468b", "80-89%"),
    ("#26185f", "> 90%"),
)

# Vote center types: the opening day that marks an early center, the two labels and their icons.
EARLY_OPENING_DAY = "OCTOBER 24"
ELEVEN_DAY = "Eleven-Day"
FIVE_DAY = "Five-Day"
SITE_ICONS = {ELEVEN_DAY: "early.svg", FIVE_DAY: "late.svg"}

# Simplification tolerance (degrees) and coordinate precision (decimal places) for published shapes.
SHAPE_TOLERANCE = 0.0000005
SHAPE_DECIMALS = 6

# Zoom levels supported by the map.
MAP_ZOOMS = range(7, 19)
