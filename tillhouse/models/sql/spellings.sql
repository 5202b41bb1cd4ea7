-- Every recognised normal form of each conformed column, with the value it stands for.
SELECT column_name, lower(value) AS normal_form, value
FROM (VALUES
    ('city', ['Bengaluru', 'Mumbai', 'Delhi', 'Hyderabad', 'Chennai', 'Pune', 'Kolkata',
              'Ahmedabad', 'Jaipur', 'Surat']),
    ('category', ['Electronics', 'Home & Kitchen', 'Fashion', 'Books', 'Beauty', 'Sports']),
    ('status', ['Placed', 'Shipped', 'Delivered', 'Cancelled', 'Returned']),
    ('method', ['UPI', 'Credit Card', 'Debit Card', 'Net Banking', 'Wallet', 'COD']),
    ('channel', ['Meta Ads', 'Google Ads', 'Email', 'SEO', 'Influencer'])
) accepted(column_name, names), unnest(names) listed(value)
UNION ALL
VALUES
    ('city', 'bangalore', 'Bengaluru'),
    ('category', 'home and kitchen', 'Home & Kitchen'),
    ('status', 'canceled', 'Cancelled')
