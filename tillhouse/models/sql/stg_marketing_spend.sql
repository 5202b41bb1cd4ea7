SELECT spend_date, campaign, channel, clicks, spend_amount
FROM silver_marketing_spend
