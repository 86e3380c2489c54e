-- Silver of payroll_rows written for DuckDB, as an independent statement of
-- the cleaning and typing rules; other reference queries start with it.
cleaned AS (
  SELECT
    NULLIF(TRIM(REGEXP_REPLACE(nome_municipio, '[ \t\n\x0B\f\r\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS nome_municipio,
    NULLIF(TRIM(REGEXP_REPLACE(codigo_unidade_gestora, '[ \t\n\x0B\f\r\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS codigo_unidade_gestora,
    NULLIF(TRIM(REGEXP_REPLACE(descricao_unidade_gestora, '[ \t\n\x0B\f\r\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS descricao_unidade_gestora,
    NULLIF(TRIM(REGEXP_REPLACE(cpf_cnpj, '[ \t\n\x0B\f\r\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS cpf_cnpj,
    NULLIF(TRIM(REGEXP_REPLACE(nome_servidor, '[ \t\n\x0B\f\r\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS nome_servidor,
    NULLIF(TRIM(REGEXP_REPLACE(tipo_cargo, '[ \t\n\x0B\f\r\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS tipo_cargo,
    NULLIF(TRIM(REGEXP_REPLACE(descricao_cargo, '[ \t\n\x0B\f\r\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS descricao_cargo,
    NULLIF(TRIM(REGEXP_REPLACE(valor_vantagem, '[ \t\n\x0B\f\r\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS valor_vantagem,
    NULLIF(TRIM(REGEXP_REPLACE(data_admissao, '[ \t\n\x0B\f\r\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS data_admissao,
    NULLIF(TRIM(REGEXP_REPLACE(matricula, '[ \t\n\x0B\f\r\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS matricula,
    NULLIF(TRIM(REGEXP_REPLACE(ano_mes, '[ \t\n\x0B\f\r\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS t_ano_mes,
    source_file AS _source_file,
    received_at,
    sha256(concat_ws('|', coalesce(nome_municipio, ''), coalesce(codigo_unidade_gestora, ''),
      coalesce(descricao_unidade_gestora, ''), coalesce(cpf_cnpj, ''), coalesce(nome_servidor, ''),
      coalesce(tipo_cargo, ''), coalesce(descricao_cargo, ''), coalesce(valor_vantagem, ''),
      coalesce(data_admissao, ''), coalesce(matricula, ''), coalesce(ano_mes, ''))) AS _row_hash
  FROM payroll_rows
),
amounts AS (
  SELECT *,
    CASE
      WHEN valor_vantagem IS NULL THEN 'empty'
      WHEN contains(valor_vantagem, ',') THEN 'ptbr_decimal_comma'
      WHEN regexp_full_match(valor_vantagem, '-?[0-9]{1,3}(\.[0-9]{3})+') THEN 'dot_thousand_integer'
      WHEN regexp_full_match(valor_vantagem, '-?[0-9]+') THEN 'integer'
      WHEN regexp_full_match(valor_vantagem, '-?[0-9]+\.[0-9]{1,2}') THEN 'decimal_dot'
      ELSE 'invalid'
    END AS rule_label,
    CASE
      WHEN contains(valor_vantagem, ',') THEN replace(replace(valor_vantagem, '.', ''), ',', '.')
      WHEN regexp_full_match(valor_vantagem, '-?[0-9]{1,3}(\.[0-9]{3})+') THEN replace(valor_vantagem, '.', '')
      ELSE valor_vantagem
    END AS amount_read
  FROM cleaned
),
amounts_ok AS (
  SELECT *,
    rule_label IN ('ptbr_decimal_comma', 'dot_thousand_integer', 'integer', 'decimal_dot')
      AND regexp_full_match(amount_read, '-?[0-9]*(\.[0-9]*)?')
      AND regexp_matches(amount_read, '[0-9]')
      AND length(ltrim(regexp_extract(amount_read, '^-?([0-9]*)', 1), '0')) <= 16 AS amount_ok,
    (CASE WHEN starts_with(amount_read, '-') THEN '-' ELSE '' END)
      || coalesce(nullif(ltrim(regexp_extract(amount_read, '^-?([0-9]*)', 1), '0'), ''), '0')
      || (CASE WHEN regexp_extract(amount_read, '\.([0-9]*)$', 1) <> ''
               THEN '.' || regexp_extract(amount_read, '\.([0-9]*)$', 1) ELSE '' END) AS amount_text
  FROM amounts
),
silver AS (
  SELECT
    nome_municipio, codigo_unidade_gestora, descricao_unidade_gestora, cpf_cnpj, nome_servidor,
    tipo_cargo, descricao_cargo, valor_vantagem, data_admissao, matricula,
    CASE WHEN regexp_full_match(t_ano_mes, '[0-9]{6}') THEN t_ano_mes END AS ano_mes,
    _source_file, received_at, _row_hash,
    CASE WHEN amount_ok THEN amount_text END AS valor_vantagem_decimal,
    CASE WHEN amount_ok THEN CAST(round_even(CAST(amount_text AS DECIMAL(38,18)) * 100, 0) AS BIGINT) END
      AS valor_vantagem_cents,
    CASE WHEN rule_label = 'empty' THEN 'empty' WHEN amount_ok THEN rule_label ELSE 'invalid' END
      AS valor_vantagem_format,
    CASE WHEN regexp_full_match(data_admissao, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              AND split_part(data_admissao, '/', 3) <> '0000'
         THEN TRY_CAST(split_part(data_admissao, '/', 3) || '-' || lpad(split_part(data_admissao, '/', 2), 2, '0')
                       || '-' || lpad(split_part(data_admissao, '/', 1), 2, '0') AS DATE) END AS data_admissao_date,
    CASE WHEN regexp_full_match(t_ano_mes, '[0-9]{6}')
              AND CAST(substr(t_ano_mes, 5, 2) AS INTEGER) BETWEEN 1 AND 12
              AND CAST(substr(t_ano_mes, 1, 4) AS INTEGER) >= 1
         THEN make_date(CAST(substr(t_ano_mes, 1, 4) AS INTEGER), CAST(substr(t_ano_mes, 5, 2) AS INTEGER), 1)
    END AS competencia_date,
    CASE WHEN regexp_full_match(descricao_cargo, '[0-9]+ +- +.+')
         THEN regexp_extract(descricao_cargo, '^([0-9]+) +- +(.+)$', 1) END AS codigo_cargo,
    CASE WHEN regexp_full_match(descricao_cargo, '[0-9]+ +- +.+')
         THEN regexp_extract(descricao_cargo, '^([0-9]+) +- +(.+)$', 2) ELSE descricao_cargo END
      AS descricao_cargo_limpa,
    coalesce(regexp_full_match(descricao_cargo, '[0-9]+ +- +.+'), false) AS cargo_pattern_valid
  FROM amounts_ok
)
