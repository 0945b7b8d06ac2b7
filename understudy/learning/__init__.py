"""Named entity recognition using models trained with Spark ML or user-supplied pretrained models."""
