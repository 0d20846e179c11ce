"""Train/test splitting, feature encoding, classification and evaluation."""
