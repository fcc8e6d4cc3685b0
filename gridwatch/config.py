"""Default parameters of the asset network and fault grouping."""

# Sphere radius used for every distance, in metres.
EARTH_RADIUS_M = 6378137.0

# Global neighbour search: half-width of the first search box, in metres, and
# of the single widened box used when the first holds too few assets.
SEARCH_RADIUS_M = 150.0
WIDE_SEARCH_RADIUS_M = 300.0

# Number of neighbours per asset, nearer candidates are ignored below this
# distance (two devices on one pole), and the minimum assets per street or box.
NEIGHBORS_PER_ASSET = 2
MIN_NEIGHBOR_DISTANCE_M = 2.0
MIN_ASSETS_PER_SEARCH = 3

# A position change is a move when either axis changes by at least this much.
MOVE_EPSILON_DEG = 0.000001

# Fault groups need this many adjacent faulty assets.
MIN_GROUP_SIZE = 3

# Street alert: open faults of one key above this share of the street's
# neighbour rows, on streets with at least this many rows.
STREET_ALERT_RATIO = 0.3
STREET_ALERT_MIN_ROWS = 10

# Reverse geocoding accepts the nearest gazetteer point within this distance.
GEOCODE_MAX_M = 60.0

# Distances are compared at this many decimals when breaking ties.
DISTANCE_TIE_DECIMALS = 6
