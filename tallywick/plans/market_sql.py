"""DuckDB SQL reference queries for the market reports, run against the same input tables."""

VALID_DISTINCT_TRADES = "SELECT DISTINCT * FROM trades WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price)"
SESSION_DISTINCT_TRADES = f"{VALID_DISTINCT_TRADES} AND hour(ts) BETWEEN 10 AND 17"
_OHLC_AGGREGATES = """
    first(price ORDER BY ts, deal_id) AS open, max(price) AS high,
    min(price) AS low, last(price ORDER BY ts, deal_id) AS close"""
_SYMBOL_WINDOW = "PARTITION BY symbol ORDER BY start"


def build_candles_sql(
    width: str, extra_aggregates: str = "", deals: str = SESSION_DISTINCT_TRADES
) -> str:
    """Return SQL that computes OHLC and ``extra_aggregates`` over ``deals`` per symbol and ``width`` time bucket."""
    return f"""
        SELECT symbol, time_bucket(INTERVAL '{width}', ts) AS start, {_OHLC_AGGREGATES}, {extra_aggregates}
        FROM ({deals}) GROUP BY 1, 2"""


_CANDLE_SERIES = f"SELECT *, row_number() OVER ({_SYMBOL_WINDOW}) AS n FROM ({build_candles_sql('5 minutes')})"

WATCHED_SYMBOL_TRADES = f"""
    SELECT deal_id, symbol, ts, price FROM ({VALID_DISTINCT_TRADES}) WHERE regexp_matches(symbol, 'QORV|K[HM]0$')"""

WATCHED_DATE_TRADES = f"""
    SELECT deal_id, symbol, ts, price FROM ({VALID_DISTINCT_TRADES}) WHERE ts >= '2019-10-21' AND ts < '2019-11-05'"""

SESSION_TRADES = f"SELECT deal_id, symbol, ts, price FROM ({SESSION_DISTINCT_TRADES})"

BUCKETED_TRADES = f"""
    SELECT *,
        ts::DATE + to_minutes(600 + (hour(ts) * 60 + minute(ts) - 600) * 60 // 90 * 90 // 60) AS start
    FROM ({SESSION_TRADES})"""

TRADE_EXTRACT = f"""
    SELECT *, time_bucket(INTERVAL '7 minutes', ts, ts::DATE + TIME '10:30') AS start
    FROM ({WATCHED_SYMBOL_TRADES} INTERSECT {WATCHED_DATE_TRADES})
    WHERE ts::TIME >= '10:30' AND ts::TIME < '16:15'"""

HOURLY_CANDLES = build_candles_sql("1 hour")

SECOND_CANDLES = build_candles_sql("1 second")

MINUTE_OPEN_CLOSE = (
    f"SELECT symbol, start, open, close FROM ({build_candles_sql('1 minute')})"
)

SESSION_HIGH_LOW = f"SELECT symbol, start + to_hours(10) AS start, high, low FROM ({build_candles_sql('1 day')})"

NUMBERED_CANDLES = f"SELECT *, row_number() OVER (ORDER BY symbol, start) AS place FROM ({HOURLY_CANDLES})"

CANDLE_LINES = f"""
    SELECT symbol, start, concat_ws(',', symbol, strftime(start, '%Y%m%d%H%M%S%g'), array_to_string(
        [if(p < 0, '-', '') || round(abs(p)::VARCHAR::DECIMAL(38, 18), 1) FOR p IN [open, high, low, close]],
        ',')) AS line
    FROM ({HOURLY_CANDLES})"""

CANDLES_BY_SETTINGS = f"""
    WITH filled AS (
        SELECT setting_id, coalesce(width_ms, 3600000) AS width, coalesce(securities, '') AS securities,
            [coalesce(date_from, '19000101'), coalesce(date_to, '20200101')] AS dates,
            [coalesce(time_from, '1000'), coalesce(time_to, '1800')] AS times
        FROM candle_settings
    ), settings AS (
        SELECT setting_id, width, securities,
            [if(d SIMILAR TO '[0-9]{{8}}', try_strptime(d, '%Y%m%d'), NULL) FOR d IN dates] AS dates,
            [if(t SIMILAR TO '([01][0-9]|2[0-3])[0-5][0-9]|2400', t[:2]::INT * 60 + t[3:]::INT, NULL)
                FOR t IN times] AS minutes
        FROM filled WHERE width > 0
    ), covered AS (
        SELECT *, hour(ts) * 60 + minute(ts) - minutes[1] AS m
        FROM ({VALID_DISTINCT_TRADES}) JOIN settings ON ts >= dates[1] AND ts < dates[2]
        WHERE m >= 0 AND m < minutes[2] - minutes[1] AND try(regexp_matches(symbol, securities))
    )
    SELECT setting_id, symbol,
        ts::DATE + to_minutes(minutes[1] + m * 60000 // width * width // 60000) AS start, {_OHLC_AGGREGATES}
    FROM covered GROUP BY 1, 2, 3"""

CANDLES_WITH_VOLUME = build_candles_sql(
    "5 minutes",
    """count(*) AS n_trades, sum(greatest(volume, 0))::BIGINT AS volume,
    sum(if(side = 'B', greatest(volume, 0), 0))::BIGINT AS buy_volume,
    sum(price * greatest(volume, 0)) / nullif(sum(greatest(volume, 0)), 0) AS vwap""",
)

CANDLES_MULTI_WIDTH = f"""
    SELECT width_minutes, symbol,
        time_bucket(to_minutes(width_minutes), ts, ts::DATE + TIME '10:00') AS start,
        {_OHLC_AGGREGATES}, count(*) AS n_trades
    FROM (SELECT *, unnest([1, 5, 15, 60, 480]) AS width_minutes FROM ({SESSION_DISTINCT_TRADES})) GROUP BY 1, 2, 3"""

CANDLES_GAP_FILLED = f"""
    WITH traded AS ({build_candles_sql("15 minutes", "count(*) AS n_trades")}),
    slots AS (
        SELECT day + to_minutes(unnest(range(600, 1080, 15))) AS start
        FROM (SELECT DISTINCT start::DATE AS day FROM traded)
    ), grid AS (
        SELECT symbol, start
        FROM (SELECT symbol, min(start) AS earliest, max(start) AS latest FROM traded GROUP BY symbol)
        JOIN slots ON start BETWEEN earliest AND latest
    ), carried AS (
        SELECT *, last_value(close IGNORE NULLS) OVER ({_SYMBOL_WINDOW}) AS latest
        FROM grid LEFT JOIN traded USING (symbol, start)
    )
    SELECT symbol, start, coalesce(open, latest) AS open, coalesce(high, latest) AS high,
        coalesce(low, latest) AS low, latest AS close, coalesce(n_trades, 0) AS n_trades
    FROM carried"""

HEIKIN_ASHI_CANDLES = f"""
    WITH RECURSIVE series AS MATERIALIZED (
        SELECT *, (open + high + low + close) / 4 AS ha_close FROM ({_CANDLE_SERIES})
    ), smoothed AS (
        SELECT *, (open + close) / 2 AS ha_open FROM series WHERE n = 1
        UNION ALL
        SELECT s.*, (p.ha_open + p.ha_close) / 2
        FROM smoothed p JOIN series s ON s.symbol = p.symbol AND s.n = p.n + 1
    )
    SELECT symbol, start, ha_open, greatest(high, ha_open, ha_close) AS ha_high,
        least(low, ha_open, ha_close) AS ha_low, ha_close
    FROM smoothed"""

VOLUME_CANDLES = f"""
    WITH running AS (
        SELECT *, sum(volume) OVER (PARTITION BY symbol, ts::DATE ORDER BY ts, deal_id) - volume AS earlier
        FROM ({SESSION_DISTINCT_TRADES} AND volume > 0)
    )
    SELECT symbol, ts::DATE AS trade_date, (earlier // 100)::BIGINT AS candle_no,
        min(ts) AS first_ts, max(ts) AS last_ts, {_OHLC_AGGREGATES}, sum(volume)::BIGINT AS volume
    FROM running GROUP BY 1, 2, 3"""

RANGE_CANDLES = f"""
    WITH RECURSIVE deals AS MATERIALIZED (
        SELECT symbol, ts::DATE AS trade_date, ts, deal_id, price,
            row_number() OVER (PARTITION BY symbol, ts::DATE ORDER BY ts, deal_id) AS n
        FROM ({SESSION_DISTINCT_TRADES})
    ), walk AS (
        SELECT *, 1::BIGINT AS candle_no, price AS o, price AS h, price AS l FROM deals WHERE n = 1
        UNION ALL
        SELECT d.*, candle_no + ended::INT, if(ended, d.price, o),
            if(ended, d.price, greatest(h, d.price)), if(ended, d.price, least(l, d.price))
        FROM (SELECT *, h - l > 0.002::DOUBLE * abs(o) AS ended FROM walk) w
        JOIN deals d ON d.symbol = w.symbol AND d.trade_date = w.trade_date AND d.n = w.n + 1
    )
    SELECT symbol, trade_date, candle_no, min(ts) AS first_ts, max(ts) AS last_ts, {_OHLC_AGGREGATES},
        count(*) AS n_trades, bool_or(h - l > 0.002::DOUBLE * abs(o)) AS complete
    FROM walk GROUP BY 1, 2, 3"""

CANDLE_PATTERNS = f"""
    WITH measured AS (
        SELECT *, abs(close - open) AS body, lag(open) OVER h AS po, lag(close) OVER h AS pc
        FROM ({HOURLY_CANDLES}) WINDOW h AS ({_SYMBOL_WINDOW})
    ), shown AS (
        SELECT symbol, start, unnest([
            if(high > low AND 10 * body <= high - low, 'doji', NULL),
            if(body > 0 AND least(open, close) - low >= 2 * body AND high - greatest(open, close) <= body,
                'hammer', NULL),
            if(open < pc AND pc < po AND po < close, 'bullish_engulfing', NULL),
            if(open > pc AND pc > po AND po > close, 'bearish_engulfing', NULL)
        ]) AS pattern
        FROM measured
    )
    SELECT * FROM shown WHERE pattern IS NOT NULL"""

CANDLE_MOVING_BANDS = f"""
    SELECT symbol, start, close, if(n >= 20, avg(close) OVER recent, NULL) AS middle,
        middle + 2 * stddev_pop(close) OVER recent AS upper_band,
        middle - 2 * stddev_pop(close) OVER recent AS lower_band
    FROM ({_CANDLE_SERIES}) WINDOW recent AS ({_SYMBOL_WINDOW} ROWS 19 PRECEDING)"""

CANDLE_MACD = f"""
    WITH RECURSIVE series AS MATERIALIZED ({_CANDLE_SERIES}), smoothed AS (
        SELECT symbol, start, n, close AS fast, close AS slow, 0::DOUBLE AS signal FROM series WHERE n = 1
        UNION ALL
        SELECT s.symbol, s.start, s.n, fast + (close - fast) * 2 / 13 AS next_fast,
            slow + (close - slow) * 2 / 27 AS next_slow, signal + (next_fast - next_slow - signal) * 2 / 10
        FROM smoothed p JOIN series s ON s.symbol = p.symbol AND s.n = p.n + 1
    )
    SELECT symbol, start, fast AS ema_fast, slow AS ema_slow, fast - slow AS macd, signal AS macd_signal
    FROM smoothed"""

CANDLE_RSI_ATR = f"""
    WITH RECURSIVE moves AS MATERIALIZED (
        SELECT symbol, start, n, greatest(close - p, 0) AS gain, greatest(p - close, 0) AS loss,
            greatest(high - low, abs(high - p), abs(low - p)) AS atr
        FROM (SELECT *, lag(close) OVER ({_SYMBOL_WINDOW}) AS p FROM ({_CANDLE_SERIES})) WHERE n > 1
    ), smoothed(symbol, start, n, gain, loss, atr) AS (
        SELECT symbol, max(start), max(n), avg(gain), avg(loss), avg(atr)
        FROM moves WHERE n <= 15 GROUP BY symbol HAVING max(n) = 15
        UNION ALL
        SELECT m.symbol, m.start, m.n,
            (13 * p.gain + m.gain) / 14, (13 * p.loss + m.loss) / 14, (13 * p.atr + m.atr) / 14
        FROM smoothed p JOIN moves m ON m.symbol = p.symbol AND m.n = p.n + 1
    )
    SELECT symbol, start, if(gain + loss = 0, 50, 100 * gain / (gain + loss)) AS rsi, atr FROM smoothed"""

DAILY_RETURNS = f"""
    SELECT symbol, start::DATE AS trade_date, open, close,
        lag(start::DATE) OVER h AS prev_date, lag(close) OVER h AS prev_close,
        if(prev_close > 0, open / prev_close - 1, NULL) AS overnight_gap,
        if(prev_close > 0, close / prev_close - 1, NULL) AS day_return
    FROM ({build_candles_sql("1 day")}) WINDOW h AS ({_SYMBOL_WINDOW})"""

DAILY_TOP_MOVERS = f"""
    SELECT start::DATE AS trade_date, if(move > 0, 'up', 'down') AS direction,
        row_number() OVER (PARTITION BY start, move > 0 ORDER BY abs(move) DESC, symbol)::INT AS place,
        symbol, move
    FROM (SELECT *, close / open - 1 AS move FROM ({build_candles_sql("1 day")}) WHERE open > 0)
    WHERE move != 0 QUALIFY place <= 10"""

REALIZED_VOLATILITY = f"""
    WITH steps AS (
        SELECT *, ln(close / lag(close) OVER (PARTITION BY symbol, start::DATE ORDER BY start)) AS step
        FROM ({build_candles_sql("5 minutes")}) WHERE close > 0
    )
    SELECT symbol, start::DATE AS trade_date, count(*) AS n_returns, sqrt(sum(step * step)) AS volatility
    FROM steps WHERE step IS NOT NULL GROUP BY 1, 2"""

MAX_DRAWDOWN = f"""
    WITH falls AS (
        SELECT *, max(close) OVER ({_SYMBOL_WINDOW}) AS peak, 1 - close / peak AS fall
        FROM ({build_candles_sql("1 minute")}) WHERE close > 0
    ), troughs AS (
        SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fall DESC, start) = 1
    )
    SELECT t.symbol, t.fall AS drawdown, min(f.start) AS peak_start, t.start AS trough_start
    FROM troughs t JOIN falls f ON f.symbol = t.symbol AND f.close = t.peak GROUP BY ALL"""

RETURN_CORRELATION_MATRIX = f"""
    WITH moves AS (SELECT symbol, start, close / open - 1 AS move FROM ({HOURLY_CANDLES}) WHERE open > 0)
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_hours,
        if(min(a.move) < max(a.move) AND min(b.move) < max(b.move), corr(a.move, b.move), NULL) AS correlation
    FROM moves a JOIN moves b ON a.start = b.start AND a.symbol < b.symbol
    GROUP BY 1, 2 HAVING count(*) >= 10"""

PRICE_SPIKE_TRADES = f"""
    SELECT deal_id, d.symbol, ts, price, start AS ref_start, close AS ref_close
    FROM ({SESSION_DISTINCT_TRADES}) d
    ASOF JOIN ({build_candles_sql("1 minute")}) c ON d.symbol = c.symbol AND date_trunc('minute', ts) > start
    WHERE start::DATE = ts::DATE AND abs(price - close) > 0.05::DOUBLE * abs(close)"""

TRADE_FEED_AUDIT = """
    WITH deals AS (
        SELECT deal_id, symbol, ts, reported_at, count(*) AS copies, hour(ts) BETWEEN 10 AND 17 AS in_session,
            coalesce(symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price), false) AS usable
        FROM trades GROUP BY ALL
    )
    SELECT symbol, reported_at::DATE AS report_date,
        sum(copies)::BIGINT AS n_rows, (sum(copies) - count(*))::BIGINT AS n_repeats,
        count(*) FILTER (NOT usable) AS n_unusable,
        count(*) FILTER (usable AND NOT in_session) AS n_off_session,
        count(*) FILTER (usable AND in_session) AS n_used,
        count(*) FILTER (usable AND in_session AND reported_at > ts + INTERVAL '10 minutes') AS n_late
    FROM deals GROUP BY 1, 2"""

PARSED_TRADE_LINES = r"""
    SELECT *, f[1] AS symbol, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
        if(regexp_matches(f[3], '^\d{17}'), try_strptime(f[3][:17], '%Y%m%d%H%M%S%g'), NULL) AS ts,
        if(f[4] SIMILAR TO '[+-]?\d+', try_cast(f[4] AS BIGINT), NULL) AS deal_id,
        if(f[5] SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?', try_cast(f[5] AS DOUBLE), NULL) AS price,
        CASE WHEN len(f) < 5 THEN 'few_fields' WHEN symbol = '' THEN 'no_symbol'
            WHEN ts IS NULL THEN 'bad_moment' WHEN deal_id IS NULL THEN 'bad_deal_id'
            WHEN price IS NULL OR NOT isfinite(price) THEN 'bad_price' END AS fault
    FROM (SELECT *, string_split(line, ',') AS f FROM trade_lines)"""

TRADE_FILE_AUDIT = f"""
    SELECT file_id, line_no, coalesce(fault, 'skipped_trade') AS reason, line
    FROM ({PARSED_TRADE_LINES}) WHERE is_header = (fault IS NULL)"""

CANDLE_TABLE_UPSERT = build_candles_sql(
    "1 hour",
    "count(*) AS n_trades, min(reported_at)::DATE AS first_reported, max(reported_at)::DATE AS last_reported",
)

CANDLE_RESTATEMENT = f"""
    WITH latest AS (
        SELECT * FROM trade_corrections WHERE kind = 'cancel' OR kind = 'amend' AND isfinite(new_price)
        QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY issued_at DESC, correction_id DESC) = 1
    ), corrected AS (
        SELECT symbol, ts, deal_id, coalesce(new_price, price) AS price
        FROM ({SESSION_DISTINCT_TRADES}) LEFT JOIN latest USING (deal_id) WHERE kind IS DISTINCT FROM 'cancel'
    )
    SELECT symbol, start, a.open, a.high, a.low, a.close,
        CASE WHEN a.open IS NULL THEN 'removed'
            WHEN (a.open, a.high, a.low, a.close) = (b.open, b.high, b.low, b.close) THEN 'same'
            ELSE 'changed' END AS status
    FROM ({HOURLY_CANDLES}) b
    LEFT JOIN ({build_candles_sql("1 hour", deals="FROM corrected")}) a USING (symbol, start)"""

TIME_WEIGHTED_CANDLES = f"""
    SELECT symbol, start, sum(price * held) / sum(held) AS twap, sum(held)::BIGINT AS priced_ms
    FROM (
        SELECT *, epoch_ms(coalesce(lead(ts) OVER deals, start + INTERVAL '5 minutes')) - epoch_ms(ts) AS held
        FROM (SELECT *, time_bucket(INTERVAL '5 minutes', ts) AS start FROM ({SESSION_DISTINCT_TRADES}))
        WINDOW deals AS (PARTITION BY symbol, start ORDER BY ts, deal_id))
    GROUP BY 1, 2"""

_FINALIZED_AT = """greatest(
    first(reported_at ORDER BY ts, deal_id), last(reported_at ORDER BY ts, deal_id),
    first(reported_at ORDER BY price DESC, reported_at), first(reported_at ORDER BY price, reported_at)) AS settled"""

CANDLE_SETTLING_AUDIT = f"""
    SELECT start::DATE AS trade_date, grace_minutes, count(*) AS n_candles,
        count(*) FILTER (settled >= start + to_minutes(5 + grace_minutes)) AS n_unsettled
    FROM (SELECT *, unnest([0, 1, 10, 60, 1440]) AS grace_minutes FROM ({build_candles_sql('5 minutes', _FINALIZED_AT)}))
    GROUP BY 1, 2"""

CANDLE_BACKTEST = f"""
    WITH marked AS (
        SELECT symbol, lookback, lead(start) OVER rule AS entry_start, lead(open) OVER rule AS entry_price,
            arg_max(close, start) OVER (PARTITION BY symbol) AS last_close,
            CASE WHEN n <= lookback THEN NULL
                WHEN close > max(high) OVER earlier THEN 1 WHEN close < min(low) OVER earlier THEN -1 END AS side
        FROM ({_CANDLE_SERIES}), (VALUES (10), (20), (55)) AS rules(lookback)
        WINDOW rule AS (PARTITION BY symbol, lookback ORDER BY start),
            earlier AS (PARTITION BY symbol, lookback ORDER BY start ROWS BETWEEN lookback PRECEDING AND 1 PRECEDING)
    ), entries AS (
        FROM marked WHERE side IS NOT NULL AND entry_start IS NOT NULL
        QUALIFY side IS DISTINCT FROM lag(side) OVER (PARTITION BY symbol, lookback ORDER BY entry_start)
    )
    SELECT symbol, lookback, entry_start, side, entry_price, lead(entry_start) OVER rule AS exit_start,
        coalesce(lead(entry_price) OVER rule, last_close) AS exit_price, side * (exit_price - entry_price) AS profit
    FROM entries WINDOW rule AS (PARTITION BY symbol, lookback ORDER BY entry_start)"""

MARKET_INDEX_CANDLES = f"""
    WITH deals AS (
        SELECT *, lag(price) OVER (PARTITION BY symbol ORDER BY ts, deal_id) AS previous
        FROM ({SESSION_DISTINCT_TRADES} AND price > 0)
    ), counted AS (
        SELECT *, count(*) FILTER (previous IS NULL) OVER (ORDER BY ts, deal_id) AS members FROM deals
    ), valued AS (
        SELECT ts, deal_id, members,
            1000 * product(coalesce(pow(price / previous, 1 / members), 1)) OVER (ORDER BY ts, deal_id) AS price
        FROM counted
    )
    SELECT time_bucket(INTERVAL '1 minute', ts) AS start, {_OHLC_AGGREGATES}, count(*) AS n_trades, max(members) AS n_members
    FROM valued GROUP BY 1"""

VOLUME_PROFILE = f"""
    WITH RECURSIVE levels AS (
        SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY price) AS n FROM (
            SELECT symbol, ts::DATE AS trade_date, if(price = 0, 0, price) AS price, sum(volume)::BIGINT AS volume
            FROM ({SESSION_DISTINCT_TRADES} AND volume > 0) GROUP BY 1, 2, 3)
    ), walk AS (
        SELECT symbol, trade_date, list(volume ORDER BY n) AS volumes, sum(volume) AS total,
            first(n ORDER BY volume DESC, n) AS peak, peak AS low, peak AS high, max(volume)::HUGEINT AS taken
        FROM levels GROUP BY 1, 2
        UNION ALL
        SELECT symbol, trade_date, volumes, total, peak, if(rises, low, low - 1), if(rises, high + 1, high),
            taken + volumes[if(rises, high + 1, low - 1)]
        FROM (SELECT *, coalesce(volumes[high + 1], 0) >= coalesce(volumes[low - 1], 0) AS rises FROM walk)
        WHERE 10 * taken < 7 * total
    )
    SELECT symbol, trade_date, price, volume, n = peak AS is_peak, n BETWEEN low AND high AS in_value_area
    FROM levels JOIN (FROM walk WHERE 10 * taken >= 7 * total) USING (symbol, trade_date)"""

CONTINUOUS_FUTURES_CANDLES = f"""
    WITH deals AS (
        SELECT *, symbol[:-3] AS root, ts::DATE AS day
        FROM ({SESSION_DISTINCT_TRADES} AND regexp_full_match(symbol, '[A-Za-z]+[FGHJKMNQUVXZ][0-9]'))
    ), expiries AS (
        SELECT root, day, symbol, sum(greatest(volume, 0)) AS volume, last(price ORDER BY ts, deal_id) AS close
        FROM deals GROUP BY 1, 2, 3
    ), schedule AS (
        SELECT root, day, lag(leader) OVER days AS symbol, lag(leader, 2) OVER days AS former
        FROM (SELECT root, day, first(symbol ORDER BY volume DESC, symbol) AS leader FROM expiries GROUP BY 1, 2)
        WINDOW days AS (PARTITION BY root ORDER BY day)
    ), gaps AS (
        SELECT s.root, s.day, entered.close - quitted.close AS gap FROM schedule s
        ASOF JOIN expiries entered ON entered.symbol = s.symbol AND s.day > entered.day
        ASOF JOIN expiries quitted ON quitted.symbol = s.former AND s.day > quitted.day
    ), adjusted AS (
        SELECT *, (SELECT coalesce(sum(gap), 0) FROM gaps WHERE root = s.root AND day > s.day) AS adjustment
        FROM schedule s
    )
    SELECT root, start, c.symbol, open + adjustment AS open, high + adjustment AS high, low + adjustment AS low,
        close + adjustment AS close, adjustment
    FROM ({build_candles_sql('1 hour', deals='FROM deals')}) c JOIN adjusted a ON a.symbol = c.symbol AND day = start::DATE"""
