"""The monthly return model: boosted regression trees in MLlib."""
