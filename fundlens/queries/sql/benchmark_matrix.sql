SELECT date,
       max(close_value) FILTER (index_name = 'NIFTY50') AS nifty_close,
       max(close_value) FILTER (index_name = 'CRISIL_GILT') AS gilt_close,
       max(index_return) FILTER (index_name = 'NIFTY50') AS nifty_return,
       max(index_return) FILTER (index_name = 'CRISIL_GILT') AS gilt_return
FROM index_returns
GROUP BY date
