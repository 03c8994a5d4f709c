"""Model typical approach paths at each monitored airport and detect anomalous approaches.

The model counts approaches per state, where a state is a grid cell, a heading sector and an altitude band. Each
approach is scored by the rarity of its states, which avoids pairwise track comparisons.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.airports import MONITORED_AIRPORTS
from skyledger.analytics.tracks import (
    deduplicate_fixes,
    build_hourly_slicing,
    is_position_jump,
)
from skyledger.functions.aviation import (
    HOLDING_CEILING_M,
    LEVEL_FLIGHT_RATE_MS,
    is_on_final_approach,
    may_be_holding,
)
from skyledger.functions.columns import (
    all_not_null,
    is_true,
    alias_columns,
    zero_if_null,
)
from skyledger.functions.geo import distance_km, is_in_box
from skyledger.functions.times import (
    HOUR,
    MINUTE,
    from_epoch,
    period_number,
    periods_between,
    to_epoch,
)
from skyledger.operators.sequences import Sequences
from skyledger.plans.congestion import timed_airport_positions
from skyledger.runtime.checkpoints import materialize

MAX_GAP_SECONDS = 300

# An approach is aborted if the aircraft descends and then climbs CLIMB_AWAY_METRES above its lowest altitude, or holds
# for HOLDING_FIXES fixes. The location of its next descent within FOLLOW_UP_HOURS distinguishes a go-around from a
# diversion.
CLIMB_AWAY_METRES = 150
HOLDING_FIXES = 4
FOLLOW_UP_HOURS = 3
# A holding pattern can serve any airport within this distance, so landing at one of them is not a diversion.
MAX_HOLD_DISTANCE_KM = 60

# An approach is off-path if its rarity is more than this many standard deviations above its airport's mean.
ANOMALY_Z_THRESHOLD = 2.0

_CELL_DEGREES = 0.1
_SECTOR_DEGREES = 45
_BAND_METRES = 1000

_AIRCRAFT = ("airport_iata", "icao24", "callsign")
_TRACK_KEY = (*_AIRCRAFT, "started")
_STATE_KEY = ("airport_iata", "cell_y", "cell_x", "sector", "band")
_MEASURES = (
    "latitude",
    "longitude",
    "on_ground",
    "baro_altitude",
    "true_track",
    "vertical_rate",
)


def build_airport_tracks(positions: DataFrame) -> DataFrame:
    """Sessionize positions in the airport areas into tracks, keeping one fix per aircraft and second.

    `started` is the track's start time in epoch seconds. A new track starts after a coverage gap, after an impossible
    position jump, or at takeoff.
    """
    airport_positions = timed_airport_positions(
        positions.filter(all_not_null("on_ground")).fillna({"callsign": ""})
    )
    fixes = materialize(deduplicate_fixes(airport_positions, _AIRCRAFT, _MEASURES))

    def is_same_track(prev: Column, curr: Column) -> Column:
        gap_seconds = curr["second"] - prev["second"]
        is_takeoff = prev["on_ground"] & ~curr["on_ground"]
        return (
            (gap_seconds <= MAX_GAP_SECONDS)
            & ~is_takeoff
            & ~is_position_jump(distance_km(prev, curr), gap_seconds)
        )

    labelled_df = Sequences(
        fixes, _AIRCRAFT, ["second"], build_hourly_slicing(positions)
    ).label_runs(is_same_track)
    return labelled_df.select(
        *fixes.columns, F.col("run_start.second").alias("started")
    )


def find_approaches(fixes: DataFrame) -> DataFrame:
    """Return one row per inbound track of any length, with its distinct `states`. The grid keeps that set small.

    A track is inbound if it reaches final approach, or is low and descending or level before any observed climb.
    """
    second = F.col("second")
    altitude = F.col("baro_altitude")
    vertical_rate = F.col("vertical_rate")
    is_airborne = ~F.col("on_ground")
    state = {
        "cell_y": F.floor(F.col("latitude") / _CELL_DEGREES),
        "cell_x": F.floor(F.col("longitude") / _CELL_DEGREES),
        "sector": F.floor(
            F.pmod(F.col("true_track") + _SECTOR_DEGREES / 2, F.lit(360))
            / _SECTOR_DEGREES
        ),
        "band": F.floor(F.greatest(altitude, F.lit(0)) / _BAND_METRES),
    }
    is_low = is_airborne & (altitude < HOLDING_CEILING_M)
    is_climbing = is_airborne & is_true(vertical_rate >= LEVEL_FLIGHT_RATE_MS)
    tracks = fixes.groupBy(*_TRACK_KEY).agg(
        F.max(second).alias("ended"),
        F.max_by(F.struct("latitude", "longitude"), second).alias("last_place"),
        F.count_if(is_airborne).alias("fixes"),
        F.count_if(may_be_holding()).alias("holding_fixes"),
        F.bool_or("on_ground").alias("landed"),
        F.min(F.when(is_airborne, altitude)).alias("lowest_altitude"),
        F.max_by(altitude, F.when(altitude.isNotNull(), second)).alias("last_altitude"),
        F.min(F.when(is_low & (vertical_rate < LEVEL_FLIGHT_RATE_MS), second)).alias(
            "low_at"
        ),
        F.min(
            F.when(is_airborne & (vertical_rate <= -LEVEL_FLIGHT_RATE_MS), second)
        ).alias("first_sink_at"),
        F.min(F.when(is_on_final_approach(), second)).alias("on_final_at"),
        F.max(F.when(is_on_final_approach(), second)).alias("last_on_final_at"),
        F.min(F.when(is_climbing, second)).alias("first_climb_at"),
        F.max(F.when(is_climbing, second)).alias("last_climb_at"),
        F.collect_set(
            F.when(
                is_low & F.col("true_track").isNotNull(),
                F.struct(*alias_columns(state)),
            )
        ).alias("states"),
    )
    is_low_without_climb = F.col("first_climb_at").isNull() & (
        F.col("lowest_altitude") < HOLDING_CEILING_M
    )
    is_low_before_climb = is_low_without_climb | (
        F.col("low_at") < F.col("first_climb_at")
    )
    return tracks.filter(F.col("on_final_at").isNotNull() | is_low_before_climb)


def find_next_descents(tracks: DataFrame, positions: DataFrame) -> DataFrame:
    """Match each track to its aircraft's next fix on final approach or on the ground, dropping unmatched tracks.

    `came_back` flags a fix in the same airport's area, and `km_on` is its distance from the end of the track.

    Fixes are downsampled to one per aircraft and minute, so each track joins to at most a few hundred rows.
    """
    second = to_epoch("position_timestamp")
    join_keys = ["icao24", "callsign"]
    is_landing = (F.col("on_ground") | is_on_final_approach()) & all_not_null(
        "position_timestamp", "latitude", "longitude"
    )
    descents = (
        positions.filter(is_landing)
        .fillna({"callsign": ""})
        .groupBy(
            *join_keys,
            period_number(second, HOUR).alias("hour"),
            period_number(second, MINUTE).alias("minute"),
        )
        .agg(
            F.max(F.struct(second.alias("second"), "latitude", "longitude")).alias(
                "down"
            )
        )
    )
    fix = F.col("down")
    lookahead = FOLLOW_UP_HOURS * HOUR
    gap_seconds = fix["second"] - F.col("ended")
    next_descents = (
        tracks.withColumn(
            "hour",
            F.explode(periods_between("ended", F.col("ended") + lookahead, HOUR)),
        )
        .join(descents, [*join_keys, "hour"])
        .filter(
            gap_seconds.between(1, lookahead)
            & ~is_position_jump(distance_km(F.col("last_place"), fix), gap_seconds)
        )
        .groupBy(*_TRACK_KEY)
        .agg(F.min(fix).alias("down"), F.first("last_place").alias("last_place"))
        .select(
            *_TRACK_KEY, "down.*", distance_km(F.col("last_place"), fix).alias("km_on")
        )
    )
    box_checks = [
        F.when(F.col("airport_iata") == airport.iata, is_in_box(airport.box))
        for airport in MONITORED_AIRPORTS
    ]
    return next_descents.select(
        *_TRACK_KEY, F.coalesce(*box_checks).alias("came_back"), "km_on"
    )


def score_track_anomalies(
    positions: DataFrame, deviations: float = ANOMALY_Z_THRESHOLD
) -> DataFrame:
    """Return every inbound track at a monitored airport with its `anomaly_score` and `finding`.

    The score is the z-score of the track's mean state rarity within its airport. The finding is the first matching
    category:

    - 'diversion': the aircraft climbed away or held, and its next descent was outside the airport's area.
    - 'go_around': it climbed from final approach and returned to the same airport, with or without a coverage gap.
    - 'broken_off': it climbed away and no later descent was observed.
    - 'off_path': the score exceeds `deviations`.
    - 'usual': none of the above.
    """
    approaches = materialize(find_approaches(build_airport_tracks(positions)))
    track_states = approaches.select(*_TRACK_KEY, F.inline("states"))
    state_counts = track_states.groupBy(*_STATE_KEY).agg(
        F.count("*").alias("approaches")
    )
    # Safe to broadcast at any scale: 7 areas of under 100 cells, 8 sectors and 3 bands give fewer than 17,000 states.
    by_track = track_states.join(F.broadcast(state_counts), list(_STATE_KEY)).groupBy(
        *_TRACK_KEY
    )
    rarity = materialize(by_track.agg(F.avg(-F.log("approaches")).alias("rarity")))
    stats = rarity.groupBy("airport_iata").agg(
        F.avg("rarity").alias("mean"), F.stddev_pop("rarity").alias("spread")
    )

    z_score = zero_if_null(
        F.when(
            F.col("spread") > 1e-9, (F.col("rarity") - F.col("mean")) / F.col("spread")
        )
    )
    landed = F.col("landed")
    returned = F.col("came_back")
    climbed_after_final = is_true(F.col("last_climb_at") > F.col("on_final_at"))
    gained_altitude = (
        F.col("last_altitude") >= F.col("lowest_altitude") + CLIMB_AWAY_METRES
    )
    climbed_away = climbed_after_final | is_true(
        gained_altitude & (F.col("first_sink_at") < F.col("last_climb_at"))
    )
    rejoined_final = is_true(F.col("last_on_final_at") > F.col("last_climb_at"))
    held_without_final = (F.col("holding_fixes") >= HOLDING_FIXES) & F.col(
        "on_final_at"
    ).isNull()
    aborted = ~landed & ~rejoined_final & (climbed_away | held_without_final)
    finding = (
        F.when(
            ~returned & (climbed_away | (F.col("km_on") > MAX_HOLD_DISTANCE_KM)),
            "diversion",
        )
        .when(climbed_after_final & (landed | rejoined_final | returned), "go_around")
        .when(aborted & climbed_away & returned.isNull(), "broken_off")
        .when(z_score > deviations, "off_path")
        .otherwise("usual")
    )
    joined_df = approaches.join(
        find_next_descents(approaches.filter(aborted), positions),
        list(_TRACK_KEY),
        "left",
    )
    # The rarity statistics have one row per monitored airport, so they are safe to broadcast.
    return joined_df.join(
        rarity.join(F.broadcast(stats), "airport_iata"), list(_TRACK_KEY), "left"
    ).select(
        *_AIRCRAFT,
        *alias_columns(
            {"track_start": from_epoch("started"), "track_end": from_epoch("ended")}
        ),
        "fixes",
        "landed",
        "lowest_altitude",
        *alias_columns(
            {
                "anomaly_score": z_score,
                "finding": finding,
                "is_unusual": finding != "usual",
            }
        ),
    )
