"""Expected categorical values in the city's data."""

# Accepted values of `borough` and `status`.
BOROUGHS = ("BRONX", "BROOKLYN", "MANHATTAN", "QUEENS", "STATEN ISLAND")
STATUSES = ("Open", "Closed", "Pending", "Assigned", "Canceled")

# Placeholder that the source uses for an unresolved borough or district.
UNSPECIFIED = "Unspecified"

# Parks and airports have a district code but no residents.
PARK_AND_AIRPORT_BOARDS = (
    "26 BRONX",
    "27 BRONX",
    "28 BRONX",
    "55 BROOKLYN",
    "56 BROOKLYN",
    "64 MANHATTAN",
    "80 QUEENS",
    "81 QUEENS",
    "82 QUEENS",
    "83 QUEENS",
    "84 QUEENS",
    "95 STATEN ISLAND",
)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# First and last hour of each part of the day; all other hours are night.
DAYTIME_HOURS = {"Morning": (5, 11), "Afternoon": (12, 16), "Evening": (17, 20)}
NIGHT = "Night"
DAY_PARTS = (*DAYTIME_HOURS, NIGHT)
