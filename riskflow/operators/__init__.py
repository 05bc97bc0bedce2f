"""DataFrame-to-DataFrame operators: velocity, behaviour, quality, evaluation, models."""
