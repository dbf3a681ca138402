SELECT
    *,
    year($readable_date(contract_start_date))::INTEGER AS year_contract_start,
    month($readable_date(contract_start_date))::INTEGER AS month_contract_start,
    day($readable_date(contract_start_date))::INTEGER AS day_contract_start
FROM (
    SELECT
        id,
        coalesce($present(company_name), 'Unknown') AS company_name,
        coalesce($present(industry), 'Unknown') AS industry,
        coalesce($present(contact_person), 'Unknown') AS contact_person,
        coalesce($present(email), 'Unknown') AS email,
        coalesce($present(phone), 'Unknown') AS phone,
        coalesce($present(address), 'Unknown') AS address,
        coalesce($present(country), 'Unknown') AS country,
        coalesce($present(contract_start_date), '0000-01-01') AS contract_start_date,
        coalesce($int(contract_value), 0) AS contract_value,
        coalesce($present(status), 'Unknown') AS status,
        account_manager_id,
        coalesce($int(annual_revenue), 0) AS annual_revenue,
        coalesce($int(employee_count), 0) AS employee_count,
        coalesce($present(last_contact_date), '0000-01-01') AS last_contact_date,
        coalesce($present(customer_since), '0000-01-01') AS customer_since,
        coalesce($float(churn_risk_score), 0) AS churn_risk_score,
        coalesce($float(satisfaction_score), 0) AS satisfaction_score,
        coalesce($present(payment_history), 'Unknown') AS payment_history,
        coalesce($present(contract_type), 'Unknown') AS contract_type,
        coalesce($float(upsell_potential), 0) AS upsell_potential
    FROM client_accounts
    WHERE NOT ($missing(id) OR $missing(account_manager_id))
)
