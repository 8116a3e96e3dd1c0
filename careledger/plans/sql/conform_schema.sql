WITH typed AS (
    SELECT
        TRY_CAST(regexp_extract(trim(nr, ' '), '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT) AS nr,
        TRY_CAST(regexp_extract(trim(rez_nr, ' '), '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT) AS rez_nr,
        TRY_CAST(regexp_extract(trim(datum, ' '), '^(-?[0-9]+)(\.0)?$', 1) AS INT) AS datum,
        mit_kurzname,
        TRY_CAST(regexp_extract(trim(brutto, ' '), '^(-?[0-9]+(\.[0-9]+)?)$', 1) AS DOUBLE) AS brutto,
        TRY_CAST(regexp_extract(trim(zuzahlung, ' '), '^(-?[0-9]+(\.[0-9]+)?)$', 1) AS DOUBLE) AS zuzahlung,
        kennzeichen,
        TRY_CAST(regexp_extract(trim(ausgefallen, ' '), '^(-?[0-9]+)(\.0)?$', 1) AS INT) AS ausgefallen,
        TRY_CAST(regexp_extract(trim(multi, ' '), '^(-?[0-9]+)(\.0)?$', 1) AS INT) AS multi,
        begruendung,
        pseudonym(text, 'UTF-8') AS text,
        TRY_CAST(regexp_extract(trim(changedate, ' '), '^(-?[0-9]+)(\.0)?$', 1) AS INT) AS changedate,
        TRY_CAST(regexp_extract(trim(changetime, ' '), '^(-?[0-9]+)(\.0)?$', 1) AS INT) AS changetime,
        TRY_CAST(regexp_extract(trim(bereitserhalten, ' '), '^(-?[0-9]+)(\.0)?$', 1) AS INT) AS bereitserhalten,
        TRY_CAST(regexp_extract(trim(teletherapie, ' '), '^(-?[0-9]+)(\.0)?$', 1) AS INT) AS teletherapie,
        azhunterbrechung,
        TRY_CAST(regexp_extract(trim(dcstatus, ' '), '^(-?[0-9]+)(\.0)?$', 1) AS INT) AS dcstatus,
        batch AS written
    FROM termin_untyped batch
)
SELECT
    * EXCLUDE (written),
    concat_ws(
        ',',
        if(ausgefallen IS NULL AND trim(written.ausgefallen, ' ') NOT IN ('', 'NaN', 'None'), 'ausgefallen', NULL),
        if(bereitserhalten IS NULL AND trim(written.bereitserhalten, ' ') NOT IN ('', 'NaN', 'None'), 'bereitserhalten', NULL),
        if(brutto IS NULL AND trim(written.brutto, ' ') NOT IN ('', 'NaN', 'None'), 'brutto', NULL),
        if(changedate IS NULL AND trim(written.changedate, ' ') NOT IN ('', 'NaN', 'None'), 'changedate', NULL),
        if(changetime IS NULL AND trim(written.changetime, ' ') NOT IN ('', 'NaN', 'None'), 'changetime', NULL),
        if(datum IS NULL AND trim(written.datum, ' ') NOT IN ('', 'NaN', 'None'), 'datum', NULL),
        if(dcstatus IS NULL AND trim(written.dcstatus, ' ') NOT IN ('', 'NaN', 'None'), 'dcstatus', NULL),
        if(multi IS NULL AND trim(written.multi, ' ') NOT IN ('', 'NaN', 'None'), 'multi', NULL),
        if(nr IS NULL AND trim(written.nr, ' ') NOT IN ('', 'NaN', 'None'), 'nr', NULL),
        if(rez_nr IS NULL AND trim(written.rez_nr, ' ') NOT IN ('', 'NaN', 'None'), 'rez_nr', NULL),
        if(teletherapie IS NULL AND trim(written.teletherapie, ' ') NOT IN ('', 'NaN', 'None'), 'teletherapie', NULL),
        if(zuzahlung IS NULL AND trim(written.zuzahlung, ' ') NOT IN ('', 'NaN', 'None'), 'zuzahlung', NULL)
    ) AS bad_columns
FROM typed
