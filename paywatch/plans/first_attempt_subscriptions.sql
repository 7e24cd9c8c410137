-- Subscription orders with a first billing attempt.
SELECT DISTINCT RecurringOrderId FROM recurring_orders WHERE AttemptsAmount = 1
