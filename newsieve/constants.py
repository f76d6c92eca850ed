"""Experiment constants shared by data preparation, training and scoring."""

GENUINE = 1
FAKE = 0
CLASS_LABELS = {"genuine": GENUINE, "fake": FAKE}

# The same id can occur in both classes, so the label is part of the composite key.
ARTICLE_KEY = ("label", "article_id")

TRAIN = "train"
DEV = "dev"
TEST = "test"
UNUSED = "unused"
SPLITS = (TRAIN, DEV, TEST)

# Training hyperparameters shared by all four classifiers.
SEED = 229
EPOCHS = 30
BATCH_SIZE = 32
LEARNING_RATE = 0.0001
WEIGHT_DECAY = 0.005

# Classification thresholds and loss cap.
THRESHOLD = 0.5
THRESHOLD_COUNT = 100
MAX_LOSS = 100.0

# Word-count features.
COUNT_VECTOR_SIZE = 100
BIAS_TERM = "(bias)"

# Token sequence length, vocabulary size and special token ids.
SEQUENCE_LENGTH = 256
CONTENT_LENGTH = SEQUENCE_LENGTH - 2
VOCAB_SIZE = 30_522
PAD, UNK, CLS, SEP = 0, 100, 101, 102
SPECIAL_TOKENS = {"[PAD]": PAD, "[UNK]": UNK, "[CLS]": CLS, "[SEP]": SEP}
FIRST_WORD_ID = 1_000

# Dimensions of the token embeddings and of the frozen encoder's output.
EMBEDDING_DIM = 64
ENCODER_DIM = 768
