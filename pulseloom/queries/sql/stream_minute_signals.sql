-- uses: minute_signals
FROM minute_signals
