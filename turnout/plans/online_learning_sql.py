"""DuckDB reference queries for the online learning plans.

On unscaled coordinates, the default step size overshoots and rounding errors grow, so those two
plans have no reference query. They are tested one gradient step at a time.
"""

from turnout.plans.common_sql import CURRENT_MODEL, POINTS_CTE, log_loss


def _gradient_descent_cte(
    lat: str, lon: str, initial_weights: str, step_size: float, tolerance: float
) -> str:
    """Build the recursive ``steps`` CTE; batch 0 holds ``initial_weights``, intercept included."""
    error = "(1 / (1 + exp(-(intercept + w_lat * x_lat + w_lon * x_lon))) - label)"
    return f"""{POINTS_CTE},
        numbered AS MATERIALIZED (
            SELECT dense_rank() OVER (ORDER BY batch_ms) AS batch_no, batch_ms, label,
                log_partition, log_offset, {lat} AS x_lat, {lon} AS x_lon
            FROM points),
        steps(batch_no, step, w_lat, w_lon, intercept, is_last) AS (
            SELECT 0::BIGINT, 0, *, true FROM ({initial_weights})
            UNION ALL
            SELECT batch_no, i, w_lat - move_lat, w_lon - move_lon, intercept,
                i = 50 OR (i > 1 AND sqrt(move_lat ^ 2 + move_lon ^ 2) < {tolerance}
                    * greatest(sqrt((w_lat - move_lat) ^ 2 + (w_lon - move_lon) ^ 2), 1))
            FROM (
                SELECT numbered.batch_no, if(is_last, 1, step + 1) AS i, w_lat, w_lon, intercept,
                    {step_size} / sqrt(i) * avg({error} * x_lat) AS move_lat,
                    {step_size} / sqrt(i) * avg({error} * x_lon) AS move_lon
                FROM steps JOIN numbered ON numbered.batch_no = steps.batch_no + is_last::INTEGER
                GROUP BY numbered.batch_no, i, w_lat, w_lon, intercept))"""


_ZERO_WEIGHTS = "SELECT 0::DOUBLE AS a, 0::DOUBLE AS b, 0::DOUBLE AS c"
_CURRENT_MODEL_WEIGHTS = f"SELECT coef_lat, coef_lon, intercept FROM {CURRENT_MODEL}"
_SCALED_DESCENT_CTE = _gradient_descent_cte(
    "group_lat / 90", "group_lon / 180", _ZERO_WEIGHTS, 0.1, 0.001
)

SCALED_WEIGHTS = f"""
    WITH RECURSIVE {_SCALED_DESCENT_CTE}
    SELECT batch_ms, count(*) AS n_points, step AS n_steps, w_lat, w_lon
    FROM steps JOIN numbered USING (batch_no) WHERE is_last GROUP BY ALL"""

SCALED_PREDICTIONS = f"""
    WITH RECURSIVE {_SCALED_DESCENT_CTE}
    SELECT log_partition, log_offset, batch_ms, label,
        (w_lat * x_lat + w_lon * x_lon > 0)::DOUBLE AS prediction
    FROM steps JOIN numbered USING (batch_no) WHERE is_last"""

WARM_STARTED_WEIGHTS = f"""
    WITH RECURSIVE {_gradient_descent_cte("group_lat", "group_lon", _CURRENT_MODEL_WEIGHTS, 0.0001, 0)}
    SELECT batch_ms, count(*) AS n_points, own.w_lat, own.w_lon,
        avg({log_loss("own.intercept + earlier.w_lat * x_lat + earlier.w_lon * x_lon")})
            AS adapted_loss,
        avg({log_loss("own.intercept + frozen.w_lat * x_lat + frozen.w_lon * x_lon")})
            AS frozen_loss
    FROM numbered
    JOIN steps AS own ON own.is_last AND own.batch_no = numbered.batch_no
    JOIN steps AS earlier ON earlier.is_last AND earlier.batch_no = numbered.batch_no - 1
    JOIN steps AS frozen ON frozen.batch_no = 0
    GROUP BY ALL"""

BATCH_PREVIEWS = f"""
    WITH {POINTS_CTE}
    SELECT batch_ms,
        (row_number() OVER (PARTITION BY batch_ms ORDER BY log_partition, log_offset))::INTEGER
            AS row_no,
        log_partition, log_offset, label, group_lat, group_lon,
        count(*) OVER (PARTITION BY batch_ms) > 10 AS has_more
    FROM points QUALIFY row_no <= 10"""
