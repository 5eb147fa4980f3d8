"""Default parameters for the experiments. Changing any of them affects results."""

# Similarity search: MinHash modulus and seed, and LSH banding parameters.
HASH_PRIME = 2_147_483_647
SIMILARITY_SEED = 2504
NUM_BANDS = 8
ROWS_PER_BAND = 16

# LSH tuning: the rows-per-band grid and the target recall on high-similarity pairs.
ROWS_PER_BAND_GRID = (32, 16, 8, 4)
MIN_RECALL = 0.95

# Nearest-neighbor search: this banding gives 97% recall at a similarity of 0.5.
NEIGHBOR_NUM_BANDS = 27
NEIGHBOR_ROWS_PER_BAND = 3

# Minimum distinct movies for an active user, and minimum users for a frequently rated movie.
MIN_MOVIES = 40
MIN_AUDIENCE_SIZE = 40
ACTIVITY_THRESHOLDS = (40, 100)

# Minimum Jaccard similarity for a candidate pair to count as near-duplicate or highly similar.
NEAR_DUPLICATE_SIMILARITY = 0.9
HIGH_SIMILARITY = 0.8

# Lengths of the published lists of pairs, recommendations and neighbors.
NUM_TOP_PAIRS = 100
NUM_RECOMMENDATIONS = 100
NUM_NEIGHBORS = 10

# Per-user train/validation/test split.
SPLIT_SEED = 5024
SPLITS = ("train", "val", "test")
HOLDOUT_SPLITS = ("val", "test")
SPLIT_WEIGHTS = (6, 2, 2)

# Years evaluated in a backtest.
TEST_YEARS = (2022, 2023, 2024)

# Minimum rating for a movie to count as relevant (liked by the user).
MIN_RELEVANT_RATING = 3.0

# Damping term of the popularity score, and its tuning grid.
BETA = 90_000
BETA_GRID = (0, 10, 100, 1_000, 10_000, 90_000)

# ALS hyperparameters and their tuning grids.
ALS_RANK = 20
ALS_REG = 0.2
ALS_ITERATIONS = 12
ALS_SEED = 5024
ALS_BLOCKS = 8
RANK_GRID = (10, 20)
REG_GRID = (0.02, 0.2)

# Number of content features in a genome vector.
GENOME_DIM = 64

# Allowed lateness for rating changes, and the window for attributing a like to a served list.
HOURS_PER_WEEK = 168
