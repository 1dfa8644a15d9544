"""The flight delay model: category encoding, decision tree, training, persistence and scoring."""
