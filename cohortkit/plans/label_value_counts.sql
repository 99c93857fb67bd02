-- Distinct members per value of every profile label at the batch date.
WITH p AS (SELECT * FROM member_profile WHERE dt = '2025-06-30'),
u AS (
    SELECT 'user_level' AS label_name, CAST(user_level AS VARCHAR) AS label_value, id_code FROM p
    UNION ALL SELECT 'v_value', CAST(v_value AS VARCHAR), id_code FROM p
    UNION ALL SELECT 'user_created_date', CAST(user_created_date AS VARCHAR), id_code FROM p
    UNION ALL SELECT 'is_co_account', CAST(is_co_account AS VARCHAR), id_code FROM p
    UNION ALL SELECT 'inviter_is_co_account', CAST(inviter_is_co_account AS VARCHAR), id_code FROM p
    UNION ALL SELECT 'bl_cust_is_co_account', CAST(bl_cust_is_co_account AS VARCHAR), id_code FROM p
    UNION ALL SELECT 'user_country', CAST(user_country AS VARCHAR), id_code FROM p
    UNION ALL SELECT 'user_province', CAST(user_province AS VARCHAR), id_code FROM p
    UNION ALL SELECT 'user_city', CAST(user_city AS VARCHAR), id_code FROM p
    UNION ALL SELECT 'is_fill_invite_code', CAST(is_fill_invite_code AS VARCHAR), id_code FROM p
    UNION ALL SELECT 'user_life_cycle', CAST(user_life_cycle AS VARCHAR), id_code FROM p
    UNION ALL SELECT 'v_score', CAST(v_score AS VARCHAR), id_code FROM p
    UNION ALL SELECT 'brand_provider_level', CAST(brand_provider_level AS VARCHAR), id_code FROM p
)
SELECT label_name, label_value, count(DISTINCT id_code) AS members
FROM u WHERE label_value IS NOT NULL
GROUP BY label_name, label_value
