-- uses: previous_closes
SELECT *, price - previous_price - price_change AS difference FROM previous_closes WHERE abs(difference) > 0.005
