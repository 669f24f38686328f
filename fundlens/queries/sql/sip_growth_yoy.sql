WITH months AS (
    SELECT month_start, sum(amount) AS sip_inflow, count(DISTINCT investor_id) AS paying_investors,
           count(DISTINCT investor_id) FILTER (month_start = joined) AS new_investors
    FROM (SELECT *, date_trunc('month', transaction_date) AS month_start,
                 min(month_start) OVER (PARTITION BY investor_id) AS joined
          FROM transactions WHERE transaction_type = 'SIP' AND transaction_date IS NOT NULL)
    GROUP BY month_start)
SELECT strftime(this.month_start, '%Y-%m') AS month, this.* EXCLUDE (month_start),
       100 * (this.sip_inflow / prior.sip_inflow - 1) AS growth_pct
FROM months AS this
LEFT JOIN months AS prior ON prior.month_start = this.month_start - INTERVAL 1 YEAR
