"""Model and training hyperparameters for predicting a response from the group's location."""

from dataclasses import dataclass

# Production hyperparameters: elastic-net regularization strength, L1 ratio, maximum training
# iterations, and the probability threshold above which a response is classified as positive.
REG_PARAM = 0.00001
ELASTIC_NET_PARAM = 0.1
MAX_ITERATIONS = 1000
THRESHOLD = 0.1


@dataclass(frozen=True)
class ResponseModel:
    """A logistic regression model on unscaled latitude and longitude, in degrees."""

    coef_lat: float
    coef_lon: float
    intercept: float
    threshold: float = THRESHOLD
    model_id: int | None = None
